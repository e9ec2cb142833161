"""Gold marts: the flat sales table, the monthly summary, star checks and sales by category."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starforge.functions.cleanse import match_key
from starforge.operators.ordinal import Numbered
from starforge.plans.gold import (
    CUSTOMER_COLUMNS,
    FACT_SELECT,
    MEASURES_SELECT,
    PRODUCT_COLUMNS,
    hash_hint,
    join_order,
    match_sales_to_dimensions,
    product_rows,
)

ATTRIBUTES_SELECT = ", ".join([f"c.{c}" for c in CUSTOMER_COLUMNS] + [f"p.{c}" for c in PRODUCT_COLUMNS])
FLAT_SELECT = f"{FACT_SELECT}, {ATTRIBUTES_SELECT}"


def sales_flat(sales: DataFrame, dim_products: Numbered, dim_customers: Numbered) -> DataFrame:
    """Each fact row with every customer and product attribute.

    Dimension keys are unique, so joining the fact back to its dimensions by key
    gives the same rows as carrying the attributes through the key lookup
    itself; this plan does the latter and joins each dimension once.
    """
    return match_sales_to_dimensions(sales, dim_products, dim_customers, FLAT_SELECT)


def sales_attributes(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The rows of :func:`sales_flat` without surrogate keys, from dimension rows that are not numbered.

    Reports that use no key read this, and so need neither dimension sorted and stored.
    """
    return match_sales_to_dimensions(sales, products, customers,
                                     f"s.sls_ord_num AS order_number, {MEASURES_SELECT}, {ATTRIBUTES_SELECT}")


def flat_from_star(fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """The flat sales table from a stored fact and its stored dimensions, matched by surrogate key."""
    products = dim_products.count()
    joins = join_order("LEFT JOIN {customers} c ON s.customer_key = c.customer_key",
                       "LEFT JOIN {products} p ON s.product_key = p.product_key", products)
    return fact.sparkSession.sql(
        f"SELECT {hash_hint(p=products, c=dim_customers.count())} s.*, {ATTRIBUTES_SELECT} FROM {{fact}} s {joins}",
        fact=fact, products=dim_products, customers=dim_customers)


def sales_summary(flat: DataFrame) -> DataFrame:
    """Amount, quantity, lines, distinct orders and distinct customers per month, country, category."""
    return flat.sparkSession.sql(
        """SELECT trunc(order_date, 'MM') AS order_month, country, category,
             CAST(sum(sales_amount) AS BIGINT) AS sales_amount, CAST(sum(quantity) AS BIGINT) AS quantity,
             count(1) AS lines, count(DISTINCT order_number) AS orders,
             count(DISTINCT customer_key) AS customers
           FROM {flat} GROUP BY 1, 2, 3""", flat=flat)


def _levels(month: str, country: str, category: str) -> str:
    """All sixteen combinations of period, country and category that a cell of these three counts in."""
    starts = {"month": month, "quarter": f"trunc({month}, 'QUARTER')", "year": f"trunc({month}, 'YEAR')", "all": "NULL"}
    periods = ", ".join(f"struct('{level}' AS period_level, CAST({start} AS DATE) AS period_start)" for level, start in starts.items())
    return f"""flatten(transform(array({periods}),
      p -> flatten(transform(array(false, true), a -> transform(array(false, true), b -> struct(
        p.period_level, p.period_start, a AS all_countries, CASE WHEN NOT a THEN {country} END AS country,
        b AS all_categories, CASE WHEN NOT b THEN {category} END AS category))))))"""


def customer_months(flat: DataFrame) -> DataFrame:
    """Who bought what when: per month, country and category the customer keys as bitmaps of 32,768 keys each.

    Bitmaps merge, so the exact number of customers of any longer period or wider
    region follows from them without the sales.  Customer keys are dense, and a
    bitmap's empty stretches compress well.
    """
    return flat.sparkSession.sql(
        """SELECT CAST(trunc(order_date, 'MM') AS DATE) AS order_month, country, category,
             bitmap_bucket_number(customer_key) AS bucket, bitmap_construct_agg(bitmap_bit_position(customer_key)) AS customers
           FROM {flat} WHERE customer_key IS NOT NULL GROUP BY 1, 2, 3, 4""", flat=flat)


def sales_cube(flat: DataFrame, months: DataFrame) -> DataFrame:
    """Totals for every level of period, country and category, from the flat sales table and its ``customer_months``.

    Amounts add up over monthly cells.  An order is reduced to the cells it has
    lines in, and orders with the same cells are counted together before these are
    widened to all levels, so neither lines nor orders are copied.  Widening is slow
    for its few bytes, so the different sets of cells are dealt to many tasks.
    """
    tasks = int(flat.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = "period_level, period_start, all_countries, country, all_categories, category"
    levels = _levels("order_month", "country", "category")
    return flat.sparkSession.sql(
        f"""WITH cells AS (
              SELECT CAST(trunc(order_date, 'MM') AS DATE) AS order_month, country, category, sum(sales_amount) AS sales_amount,
                sum(quantity) AS quantity, count(1) AS lines FROM {{flat}} GROUP BY 1, 2, 3),
            orders AS (
              SELECT explode(array_distinct(flatten(transform(cells, c -> {_levels("c.order_month", "c.country", "c.category")})))) AS l, orders
              FROM (SELECT /*+ REPARTITION({tasks}) */ cells, count(1) AS orders FROM (
                      SELECT sort_array(collect_set(struct(CAST(trunc(order_date, 'MM') AS DATE) AS order_month, country, category))) AS cells
                      FROM {{flat}} WHERE order_number IS NOT NULL GROUP BY order_number)
                    GROUP BY cells)),
            customers AS (
              SELECT l, bitmap_count(bitmap_or_agg(customers)) AS customers
              FROM (SELECT explode({levels}) AS l, bucket, customers FROM {{months}}) GROUP BY l, bucket),
            parts AS (
              SELECT explode({levels}) AS l, sales_amount, quantity, lines, 0L AS orders, 0L AS customers FROM cells
              UNION ALL SELECT l, NULL, NULL, 0L, orders, 0L FROM orders
              UNION ALL SELECT l, NULL, NULL, 0L, 0L, customers FROM customers)
            SELECT {", ".join(f"l.{k}" for k in keys.split(", "))}, CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
              CAST(sum(quantity) AS BIGINT) AS quantity, sum(lines) AS lines, sum(orders) AS orders, sum(customers) AS customers
            FROM parts GROUP BY l""", flat=flat, months=months)


def star_integrity(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame,
                   silver_sales: DataFrame) -> DataFrame:
    """Five checks (check, violations); a clean star has 0 everywhere.

    Fact and silver rows are tagged and summed in one aggregate (fact rows count
    +1 and silver rows -1 towards the fan-out), so the fact is computed once;
    the dimension checks count keys with more than one row.
    """
    return fact.sparkSession.sql(
        f"""SELECT stack(3, 'fact_missing_product', p, 'fact_missing_customer', c,
                         'fact_rows_fanned_out', d) AS (check, violations)
            FROM (SELECT coalesce(sum(mp), 0) AS p, coalesce(sum(mc), 0) AS c, coalesce(sum(delta), 0) AS d
                  FROM (SELECT CAST(product_key IS NULL AS BIGINT) AS mp,
                               CAST(customer_key IS NULL AS BIGINT) AS mc, 1L AS delta FROM {{fact}}
                        UNION ALL SELECT 0L, 0L, -1L FROM {{silver_sales}}))
            UNION ALL
            SELECT 'repeated_customer_id', count_if(n > 1)
            FROM (SELECT count(1) AS n FROM {{dim_customers}} GROUP BY customer_id)
            UNION ALL
            SELECT 'repeated_product_number', count_if(n > 1)
            FROM (SELECT count(1) AS n FROM {{dim_products}} GROUP BY {match_key('product_number')})""",
        fact=fact, silver_sales=silver_sales, dim_customers=dim_customers, dim_products=dim_products)


def sales_by_category(silver_sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Total amount, quantity and lines per category of the matching current product.

    Surrogate keys play no part, so the unnumbered product rows are used: no
    checkpoint, a lookup join (broadcast when the product table is small by
    Spark's size estimate) and a partial aggregate before the only shuffle.
    """
    rows = product_rows(products, categories)
    matched = match_sales_to_dimensions(
        silver_sales, rows, None, "p.category, s.sls_sales, s.sls_quantity")
    return silver_sales.sparkSession.sql(
        """SELECT category, CAST(sum(sls_sales) AS BIGINT) AS sales_amount,
             CAST(sum(sls_quantity) AS BIGINT) AS quantity, count(1) AS lines
           FROM {matched} GROUP BY category""", matched=matched)


SALES_FLAT_SQL = " SELECT * FROM sales_flat"

SALES_SUMMARY_SQL = """
SELECT date_trunc('month', order_date)::DATE AS order_month, country, category,
  CAST(sum(sales_amount) AS BIGINT) AS sales_amount, CAST(sum(quantity) AS BIGINT) AS quantity,
  count(*) AS lines, count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers
FROM sales_flat GROUP BY ALL
"""

PUBLISH_MARTS_SQL = f"""
SELECT 'sales_flat' AS name, count(*) AS row_count, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount
FROM sales_flat
UNION ALL SELECT 'sales_summary', count(*), CAST(coalesce(sum(sales_amount), 0) AS BIGINT) FROM ({SALES_SUMMARY_SQL})
"""

STAR_INTEGRITY_SQL = """
SELECT 'fact_missing_product' AS "check", (SELECT count(*) FROM fact_sales WHERE product_key IS NULL) AS violations
UNION ALL SELECT 'fact_missing_customer', (SELECT count(*) FROM fact_sales WHERE customer_key IS NULL)
UNION ALL SELECT 'repeated_customer_id', (SELECT count(*) FROM (SELECT customer_id FROM dim_customers GROUP BY customer_id HAVING count(*) > 1))
UNION ALL SELECT 'repeated_product_number', (SELECT count(*) FROM (SELECT upper(rtrim(product_number, ' ')) FROM dim_products GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fact_rows_fanned_out', (SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM s_sales)
"""

SALES_BY_CATEGORY_SQL = """
SELECT p.category, CAST(sum(s.sls_sales) AS BIGINT) AS sales_amount,
  CAST(sum(s.sls_quantity) AS BIGINT) AS quantity, count(*) AS lines
FROM s_sales s LEFT JOIN dim_p_rows p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
GROUP BY p.category
"""

SALES_CUBE_SQL = """
SELECT period_level, CASE period_level WHEN 'all' THEN NULL ELSE date_trunc(period_level, order_date)::DATE END AS period_start,
  all_countries, CASE WHEN NOT all_countries THEN country END AS country,
  all_categories, CASE WHEN NOT all_categories THEN category END AS category,
  CAST(sum(sales_amount) AS BIGINT) AS sales_amount, CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS lines,
  count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers
FROM sales_flat CROSS JOIN (VALUES ('month'), ('quarter'), ('year'), ('all')) p(period_level)
CROSS JOIN (VALUES (true), (false)) a(all_countries) CROSS JOIN (VALUES (true), (false)) b(all_categories)
GROUP BY ALL
"""
