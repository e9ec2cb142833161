"""Gold layer: customer and product dimensions with 1..N surrogate keys, and the sales fact.

Keys match under the source systems' collation (case-blind, trailing spaces
ignored): both sides get an explicit ``upper(rtrim(..))`` key column and the
join is a plain equi-join, so Spark can hash or broadcast it.  All joins are left
outer joins: no sale, customer or product is dropped, and a repeated key on the
right multiplies rows exactly as the star schema has always done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starforge.functions.cleanse import match_key, resolve_gender
from starforge.operators.ordinal import Numbered, number_rows
from starforge.schemas import GOLD

CUSTOMER_COLUMNS = GOLD["dim_customers"].names[1:]
PRODUCT_COLUMNS = GOLD["dim_products"].names[1:]
FACT_COLUMNS = GOLD["fact_sales"].names


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers enriched with ERP birth date, gender and country (no key yet).

    One row per customer per matching demographics row per matching location
    row; a customer without matches keeps one row with nulls.  Both ERP tables
    grow with the customer base, so Spark chooses the join strategy from their
    sizes (AQE turns a small side into a broadcast at run time).
    """
    return customers.sparkSession.sql(
        f"""SELECT c.cst_id AS customer_id, c.cst_key AS customer_number,
              c.cst_firstname AS first_name, c.cst_lastname AS last_name, l.cntry AS country,
              c.cst_marital_status AS marital_status,
              {resolve_gender('c.cst_gndr', 'd.gen')} AS gender,
              d.bdate AS birthdate, c.cst_create_date AS create_date
            FROM {{customers}} c
            LEFT JOIN (SELECT {match_key('cid')} AS _k, bdate, gen FROM {{demographics}}
                       WHERE cid IS NOT NULL) d ON {match_key('c.cst_key')} = d._k
            LEFT JOIN (SELECT {match_key('cid')} AS _k, cntry FROM {{locations}}
                       WHERE cid IS NOT NULL) l ON {match_key('c.cst_key')} = l._k""",
        customers=customers, demographics=demographics, locations=locations)


def gold_dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> Numbered:
    """The customer dimension, numbered 1..N by customer id then every other column."""
    rows = customer_rows(customers, demographics, locations)
    return number_rows(rows, "customer_key", [f"`{c}`" for c in CUSTOMER_COLUMNS])


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category attributes (no key yet).

    The category table is a short lookup list; Spark broadcasts it when its
    file size is under the broadcast threshold and shuffles otherwise.
    """
    return products.sparkSession.sql(
        f"""SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
              p.cat_id AS category_id, k.cat AS category, k.subcat AS subcategory, k.maintenance,
              p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
            FROM {{products}} p
            LEFT JOIN (SELECT {match_key('id')} AS _k, cat, subcat, maintenance FROM {{categories}}
                       WHERE id IS NOT NULL) k ON {match_key('p.cat_id')} = k._k
            WHERE p.prd_end_dt IS NULL""", products=products, categories=categories)


def gold_dim_products(products: DataFrame, categories: DataFrame) -> Numbered:
    """The product dimension, numbered 1..N by start date, product number, then every column."""
    rows = product_rows(products, categories)
    order = ["start_date", match_key("product_number")] + [f"`{c}`" for c in PRODUCT_COLUMNS]
    return number_rows(rows, "product_key", order)


MEASURES_SELECT = """s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
  s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price"""
FACT_SELECT = "s.sls_ord_num AS order_number, p.product_key, c.customer_key, " + MEASURES_SELECT


# A dimension of more rows is too large to broadcast.
BROADCAST_ROWS = 500_000


def hash_hint(**rows: int) -> str:
    """A hint to look sales up in hash tables of the dimensions in ``rows`` (rows by SQL alias).

    Spark would sort the sales by the key of a dimension that is not tiny.  That
    takes memory for all lines of a task, most of all where one account has very
    many; a hash table holds the dimension's rows only, and the lines pass by.
    They stay where they are unless the dimension is too large to broadcast.
    """
    large = ", ".join(alias for alias, n in rows.items() if n > BROADCAST_ROWS)
    small = ", ".join(alias for alias, n in rows.items() if n <= BROADCAST_ROWS)
    hints = [f"{how}({aliases})" for how, aliases in (("SHUFFLE_HASH", large), ("BROADCAST", small)) if aliases]
    return f"/*+ {', '.join(hints)} */" if hints else ""


def join_order(customers: str, products: str, product_rows: int | None) -> str:
    """The join clauses of both dimensions in the order in which sales meet them.

    Customers, the largest dimension, come first: lines that move to them carry no
    product attributes yet.  Products too large to broadcast come before them, since
    lines stay grouped as they moved last, and reports aggregate them there.  Grouped by
    product, the lines of a popular one fill a task, yet are too few for Spark to split.
    """
    products_last = product_rows is None or product_rows <= BROADCAST_ROWS
    return f"{customers} {products}" if products_last else f"{products} {customers}"


def match_sales_to_dimensions(sales: DataFrame, products: DataFrame | Numbered | None,
                              customers: DataFrame | Numbered | None, select: str, products_first: bool = False) -> DataFrame:
    """Silver sales ``s`` left-joined to every matching product row ``p`` and customer row ``c``.

    ``products`` must carry ``product_number`` and ``customers`` ``customer_id``;
    ``select`` is the SQL projection over the aliases.  The rows of numbered
    dimensions are known; ``hash_hint`` chooses their joins and ``join_order`` their order.
    With ``products_first``, for a ``select`` that takes only a product's key, lines that
    move to customers carry that key instead of the longer product number.
    """
    to_customers = to_products = ""
    frames = {"sales": sales}
    if customers is not None:
        frames["customers"] = customers.df if isinstance(customers, Numbered) else customers
        to_customers = "LEFT JOIN {customers} c ON s.sls_cust_id = c.customer_id"
    if products is not None:
        frames["products"] = products.df if isinstance(products, Numbered) else products
        to_products = (f"LEFT JOIN (SELECT *, {match_key('product_number')} AS _pk FROM {{products}}) p "
                       f"ON {match_key('s.sls_prd_key')} = p._pk")
    joins = f"{to_products} {to_customers}" if products_first else join_order(
        to_customers, to_products, products.rows if isinstance(products, Numbered) else None)
    hint = hash_hint(**{alias: d.rows for alias, d in (("p", products), ("c", customers)) if isinstance(d, Numbered)})
    return sales.sparkSession.sql(
        f"SELECT {hint} {select} FROM {{sales}} s {joins}", **frames)


def gold_fact_sales(sales: DataFrame, dim_products: Numbered, dim_customers: Numbered) -> DataFrame:
    """The sales fact: order lines with product and customer surrogate keys.

    The current product version's key is used whatever the order date.  Lines
    without a match keep a null key; none is dropped.
    """
    return match_sales_to_dimensions(sales, dim_products, dim_customers, FACT_SELECT, products_first=True)


def build_gold(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Both dimensions and the fact from one set of silver tables."""
    dim_c = gold_dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    dim_p = gold_dim_products(silver["crm_prd_info"], silver["erp_cat_g1v2"])
    fact = gold_fact_sales(silver["crm_sales_details"], dim_p, dim_c)
    return {"dim_customers": dim_c.df, "dim_products": dim_p.df, "fact_sales": fact}


# DuckDB SQL of the star schema over the silver expressions.
GOLD_SQL = r"""
dim_c_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
    c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
    CASE WHEN c.cst_gndr IN ('Female', 'Male') THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
    d.bdate AS birthdate, c.cst_create_date AS create_date
  FROM s_cust c
  LEFT JOIN s_demo d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
  LEFT JOIN s_loc l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))),
dim_customers AS (
  SELECT row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST,
    first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, country ASC NULLS FIRST,
    marital_status ASC NULLS FIRST, gender ASC NULLS FIRST, birthdate ASC NULLS FIRST,
    create_date ASC NULLS FIRST) AS customer_key, *
  FROM dim_c_rows),
dim_p_rows AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
    p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
    p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM s_prd p LEFT JOIN s_cat c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))
  WHERE p.prd_end_dt IS NULL),
dim_products AS (
  SELECT row_number() OVER (ORDER BY start_date ASC NULLS FIRST,
    upper(rtrim(product_number, ' ')) ASC NULLS FIRST, product_id ASC NULLS FIRST,
    product_number ASC NULLS FIRST, product_name ASC NULLS FIRST, category_id ASC NULLS FIRST,
    category ASC NULLS FIRST, subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST,
    cost ASC NULLS FIRST, product_line ASC NULLS FIRST, start_date ASC NULLS FIRST) AS product_key, *
  FROM dim_p_rows),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
    s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
    s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
  FROM s_sales s
  LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id),
sales_flat AS (
  SELECT f.*, c.customer_id, c.customer_number, c.first_name, c.last_name, c.country,
    c.marital_status, c.gender, c.birthdate, c.create_date,
    p.product_id, p.product_number, p.product_name, p.category_id, p.category, p.subcategory,
    p.maintenance, p.cost, p.product_line, p.start_date
  FROM fact_sales f
  LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  LEFT JOIN dim_products p ON f.product_key = p.product_key)
"""

DIM_CUSTOMERS_SQL = """
SELECT customer_key, customer_id, customer_number, first_name, last_name, country, marital_status,
  gender, birthdate, create_date FROM dim_customers"""
DIM_PRODUCTS_SQL = """
SELECT product_key, product_id, product_number, product_name, category_id, category, subcategory,
  maintenance, cost, product_line, start_date FROM dim_products"""
FACT_SALES_SQL = " SELECT * FROM fact_sales"


def with_star(sql: str) -> str:
    """Reference SQL completed with the silver and star-schema expressions it reads.

    ``sql`` is a final SELECT, or further common table expressions starting
    with a comma, or a complete statement over the raw tables (starting WITH).
    """
    from starforge.plans.silver import SILVER_SQL
    body = sql.lstrip()
    if body.upper().startswith("WITH "):
        return body
    star = "WITH " + SILVER_SQL + "," + GOLD_SQL
    return star + (body if body.startswith(",") else " " + body)
