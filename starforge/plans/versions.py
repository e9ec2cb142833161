"""Dimensions with one key per version, and the sales fact keyed to the versions valid on each order date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starforge.functions.cleanse import match_key, resolve_gender
from starforge.operators.ordinal import Numbered, number_rows
from starforge.plans.gold import hash_hint
from starforge.session import pin


def customer_versions(history: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per customer version, numbered by customer and start.

    An ERP table may hold several rows for a customer number; each attribute is
    then the smallest known value, so no version is multiplied.
    """
    rows = history.sparkSession.sql(
        f"""WITH d AS (SELECT {match_key('cid')} AS k, min(bdate) AS bdate,
                              min(CASE WHEN gen <> 'n/a' THEN gen END) AS gen
                       FROM {{demographics}} WHERE cid IS NOT NULL GROUP BY 1),
                 l AS (SELECT {match_key('cid')} AS k,
                              coalesce(min(CASE WHEN cntry <> 'n/a' THEN cntry END), min(cntry)) AS cntry
                       FROM {{locations}} WHERE cid IS NOT NULL GROUP BY 1)
            SELECT h.cst_id AS customer_id, h.cst_key AS customer_number, h.cst_firstname AS first_name,
              h.cst_lastname AS last_name, l.cntry AS country, h.cst_marital_status AS marital_status,
              {resolve_gender('h.cst_gndr', 'd.gen')} AS gender, d.bdate AS birthdate,
              h.valid_from, h.valid_to, h.is_current
            FROM {{history}} h LEFT JOIN d ON {match_key('h.cst_key')} = d.k
            LEFT JOIN l ON {match_key('h.cst_key')} = l.k""",
        history=history, demographics=demographics, locations=locations)
    return number_rows(rows, "customer_version_key", ["customer_id", "valid_from"]).df


def product_versions(products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per silver product row, past versions included, numbered by start and product number."""
    rows = products.sparkSession.sql(
        f"""WITH k AS (SELECT {match_key('id')} AS k, min(struct(cat, subcat, maintenance)) AS c
                       FROM {{categories}} WHERE id IS NOT NULL GROUP BY 1)
            SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
              k.c.cat AS category, k.c.subcat AS subcategory, k.c.maintenance AS maintenance, p.prd_cost AS cost,
              p.prd_line AS product_line, p.prd_start_dt AS valid_from, p.prd_end_dt AS valid_to,
              p.prd_end_dt IS NULL AS is_current
            FROM {{products}} p LEFT JOIN k ON {match_key('p.cat_id')} = k.k""", products=products, categories=categories)
    return number_rows(rows, "product_version_key",
                       ["valid_from", match_key("product_number"), *[f"`{c}`" for c in rows.columns]]).df


def fact_by_version(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver sales keyed to the product and customer versions valid on each order date.

    The versions of a product or customer travel as one array, latest first, so
    each line meets one row of either dimension and is never multiplied.  The
    arrays are stored first: Spark can then split the lines of an account that has
    very many, which it can't do while it still collects the account's versions.
    """
    def versions(dimension: DataFrame, key: str, name: str) -> Numbered:
        arrays = pin(dimension.sparkSession.sql(
            f"""SELECT {key} AS k, sort_array(collect_list(struct(-unix_date(valid_from) AS latest, {name} AS key,
                  valid_from, valid_to))) AS versions
                FROM {{d}} WHERE valid_from IS NOT NULL AND {key} IS NOT NULL GROUP BY 1""", d=dimension), "versions")
        return Numbered(arrays, arrays.count())

    p, c = versions(products, match_key("product_number"), "product_version_key"), versions(customers, "customer_id", "customer_version_key")
    valid = "get(filter({}.versions, v -> v.valid_from <= s.sls_order_dt AND coalesce(v.valid_to >= s.sls_order_dt, true)), 0).key"
    return sales.sparkSession.sql(
        f"""SELECT {hash_hint(p=p.rows)} s.sls_ord_num AS order_number, {valid.format('p')} AS product_version_key,
              s.customer_version_key, s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date,
              s.sls_due_dt AS due_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
            FROM (SELECT {hash_hint(c=c.rows)} s.*, {valid.format('c')} AS customer_version_key
                  FROM {{sales}} s LEFT JOIN {{customers}} c ON s.sls_cust_id = c.k) s
            LEFT JOIN {{products}} p ON {match_key('s.sls_prd_key')} = p.k""",
        sales=sales, products=p.df, customers=c.df)
