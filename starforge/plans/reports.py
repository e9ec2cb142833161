"""Sales reports over the star schema and the cleaned order lines.

Each report is Spark SQL over its input DataFrames: aggregates first (partial
aggregation before the shuffle keeps hot customers and products cheap), then
windows over the already small aggregated rows.  Global orderings that would
need a single task use the distributed ranking operator instead.  Beside each
report is DuckDB SQL stating the same result over the raw tables, used as a
test of the report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from starforge.functions.cleanse import match_key, parse_int_date
from starforge.operators.ordinal import number_rows, rank_with_running_sum
from starforge.session import pin


def _sql(df: DataFrame, text: str, **frames: DataFrame) -> DataFrame:
    return df.sparkSession.sql(text, **frames)


def monthly_sales_by_country(flat: DataFrame) -> DataFrame:
    """Monthly sales per customer country with each country's share of the month's total."""
    return _sql(flat, """
        SELECT order_month, country, sales_amount, orders, customers,
          CASE WHEN month_total = 0 THEN NULL ELSE sales_amount / month_total END AS share
        FROM (SELECT *, sum(sales_amount) OVER (PARTITION BY order_month) AS month_total
              FROM (SELECT trunc(order_date, 'MM') AS order_month, country,
                      CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
                      count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers
                    FROM {flat} WHERE order_date IS NOT NULL GROUP BY 1, 2))""", flat=flat)


MONTHLY_SALES_BY_COUNTRY_SQL = """
SELECT order_month, country, sales_amount, orders, customers,
  CASE WHEN month_total = 0 THEN NULL ELSE sales_amount / month_total END AS share
FROM (SELECT *, sum(sales_amount) OVER (PARTITION BY order_month) AS month_total
      FROM (SELECT date_trunc('month', order_date)::DATE AS order_month, country,
              CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
              count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers
            FROM sales_flat WHERE order_date IS NOT NULL GROUP BY 1, 2))
"""


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    """Per customer key: first and last order, orders, lines, amount and average order value."""
    return _sql(fact, """
        SELECT customer_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
          count(DISTINCT order_number) AS orders, count(1) AS lines,
          CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
          CASE WHEN count(DISTINCT order_number) = 0 THEN NULL
               ELSE sum(sales_amount) / count(DISTINCT order_number) END AS avg_order_value
        FROM {fact} WHERE customer_key IS NOT NULL GROUP BY customer_key""", fact=fact)


CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT customer_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  count(DISTINCT order_number) AS orders, count(*) AS lines,
  CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
  CASE WHEN count(DISTINCT order_number) = 0 THEN NULL
       ELSE sum(sales_amount) / count(DISTINCT order_number) END AS avg_order_value
FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
"""


def top_products_per_category(flat: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest sales amount in each category."""
    return _sql(flat, f"""
        SELECT category, rank, product_key, product_number, product_name, sales_amount
        FROM (SELECT *, CAST(row_number() OVER (PARTITION BY category
                ORDER BY sales_amount DESC, product_number ASC NULLS FIRST, product_key ASC) AS INT) AS rank
              FROM (SELECT product_key, product_number, product_name, category,
                      coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount
                    FROM {{flat}} WHERE product_key IS NOT NULL
                    GROUP BY product_key, product_number, product_name, category))
        WHERE rank <= {int(k)}""", flat=flat)


TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, rank, product_key, product_number, product_name, sales_amount
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY category
        ORDER BY sales_amount DESC, product_number ASC NULLS FIRST, product_key ASC) AS INTEGER) AS rank
      FROM (SELECT product_key, product_number, product_name, category,
              coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount
            FROM sales_flat WHERE product_key IS NOT NULL
            GROUP BY product_key, product_number, product_name, category))
WHERE rank <= 10
"""


def top_customers_per_country(flat: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customer keys with the highest sales amount in each country."""
    return _sql(flat, f"""
        SELECT country, rank, customer_key, customer_number, sales_amount, orders
        FROM (SELECT *, CAST(row_number() OVER (PARTITION BY country
                ORDER BY sales_amount DESC, customer_key ASC) AS INT) AS rank
              FROM (SELECT customer_key, customer_number, country,
                      coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount,
                      count(DISTINCT order_number) AS orders
                    FROM {{flat}} WHERE customer_key IS NOT NULL
                    GROUP BY customer_key, customer_number, country))
        WHERE rank <= {int(k)}""", flat=flat)


TOP_CUSTOMERS_PER_COUNTRY_SQL = """
SELECT country, rank, customer_key, customer_number, sales_amount, orders
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY country
        ORDER BY sales_amount DESC, customer_key ASC) AS INTEGER) AS rank
      FROM (SELECT customer_key, customer_number, country,
              coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount,
              count(DISTINCT order_number) AS orders
            FROM sales_flat WHERE customer_key IS NOT NULL
            GROUP BY customer_key, customer_number, country))
WHERE rank <= 5
"""


def order_totals(sales: DataFrame) -> DataFrame:
    """One row per order number: lines, distinct products, quantity, amount, date, customers."""
    return _sql(sales, f"""
        SELECT sls_ord_num AS order_number, count(1) AS lines,
          count(DISTINCT {match_key('sls_prd_key')}) AS products,
          CAST(sum(sls_quantity) AS BIGINT) AS quantity, CAST(sum(sls_sales) AS BIGINT) AS sales_amount,
          min(sls_order_dt) AS order_date, count(DISTINCT sls_cust_id) AS customers
        FROM {{sales}} WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num""", sales=sales)


ORDER_TOTALS_SQL = """
SELECT sls_ord_num AS order_number, count(*) AS lines,
  count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS products,
  CAST(sum(sls_quantity) AS BIGINT) AS quantity, CAST(sum(sls_sales) AS BIGINT) AS sales_amount,
  min(sls_order_dt) AS order_date, count(DISTINCT sls_cust_id) AS customers
FROM s_sales WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num
"""


def shipping_lead_times(sales: DataFrame) -> DataFrame:
    """Per order month: lines, shipped lines, mean days to ship, late and early shipments."""
    return _sql(sales, """
        SELECT trunc(sls_order_dt, 'MM') AS order_month, count(1) AS lines,
          count(sls_ship_dt) AS shipped_lines,
          avg(datediff(sls_ship_dt, sls_order_dt)) AS avg_days_to_ship,
          count_if(sls_ship_dt > sls_due_dt) AS late_lines,
          count_if(sls_ship_dt < sls_order_dt) AS early_lines
        FROM {sales} WHERE sls_order_dt IS NOT NULL GROUP BY 1""", sales=sales)


SHIPPING_LEAD_TIMES_SQL = """
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS lines,
  count(sls_ship_dt) AS shipped_lines, avg(sls_ship_dt - sls_order_dt) AS avg_days_to_ship,
  count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines,
  count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS early_lines
FROM s_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
"""


def category_running_totals(flat: DataFrame) -> DataFrame:
    """Monthly sales per category with the running total since the category's first month."""
    return _sql(flat, """
        SELECT category, order_month, month_amount,
          CAST(sum(month_amount) OVER (PARTITION BY category ORDER BY order_month
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_amount
        FROM (SELECT category, trunc(order_date, 'MM') AS order_month,
                coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS month_amount
              FROM {flat} WHERE order_date IS NOT NULL GROUP BY 1, 2)""", flat=flat)


CATEGORY_RUNNING_TOTALS_SQL = """
SELECT category, order_month, month_amount,
  CAST(sum(month_amount) OVER (PARTITION BY category ORDER BY order_month
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_amount
FROM (SELECT category, date_trunc('month', order_date)::DATE AS order_month,
        coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS month_amount
      FROM sales_flat WHERE order_date IS NOT NULL GROUP BY 1, 2)
"""


def yearly_category_growth(flat: DataFrame) -> DataFrame:
    """Sales per category and year with the previous year's amount and the growth rate."""
    return _sql(flat, """
        SELECT category, order_year, sales_amount, prev_amount,
          CASE WHEN prev_amount IS NULL OR prev_amount = 0 THEN NULL
               ELSE (sales_amount - prev_amount) / prev_amount END AS growth
        FROM (SELECT *, CASE WHEN lag(order_year) OVER w = order_year - 1
                             THEN lag(sales_amount) OVER w END AS prev_amount
              FROM (SELECT category, year(order_date) AS order_year,
                      coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount
                    FROM {flat} WHERE order_date IS NOT NULL GROUP BY 1, 2)
              WINDOW w AS (PARTITION BY category ORDER BY order_year))""", flat=flat)


YEARLY_CATEGORY_GROWTH_SQL = """
SELECT a.category, a.order_year, a.sales_amount, b.sales_amount AS prev_amount,
  CASE WHEN b.sales_amount IS NULL OR b.sales_amount = 0 THEN NULL
       ELSE (a.sales_amount - b.sales_amount) / b.sales_amount END AS growth
FROM (SELECT category, CAST(year(order_date) AS INTEGER) AS order_year,
        coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount
      FROM sales_flat WHERE order_date IS NOT NULL GROUP BY 1, 2) a
LEFT JOIN (SELECT category, CAST(year(order_date) AS INTEGER) AS order_year,
        coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount
      FROM sales_flat WHERE order_date IS NOT NULL GROUP BY 1, 2) b
  ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1
"""


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by first order month, and the share of each cohort ordering in each later month."""
    return _sql(fact, """
        WITH months AS (SELECT DISTINCT customer_key, trunc(order_date, 'MM') AS m
                        FROM {fact} WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
             cohorts AS (SELECT customer_key, min(m) AS cohort_month FROM months GROUP BY customer_key),
             sizes AS (SELECT cohort_month, count(1) AS cohort_size FROM cohorts GROUP BY cohort_month)
        SELECT c.cohort_month,
          CAST((year(x.m) * 12 + month(x.m)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INT)
            AS months_since,
          s.cohort_size, count(1) AS active_customers, count(1) / s.cohort_size AS retention
        FROM months x JOIN cohorts c ON x.customer_key = c.customer_key
        JOIN sizes s ON s.cohort_month = c.cohort_month
        GROUP BY c.cohort_month, 2, s.cohort_size""", fact=fact)


COHORT_RETENTION_SQL = """
, months AS (SELECT DISTINCT customer_key, date_trunc('month', order_date)::DATE AS m
             FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT customer_key, min(m) AS cohort_month FROM months GROUP BY customer_key),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month,
  CAST((year(x.m) * 12 + month(x.m)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER)
    AS months_since,
  s.cohort_size, count(*) AS active_customers, count(*) / s.cohort_size AS retention
FROM months x JOIN cohorts c ON x.customer_key = c.customer_key
JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, 2, s.cohort_size
"""


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    """Per year of first order: customers, those with a second order, and the repeat rate."""
    return _sql(fact, """
        SELECT first_year, count(1) AS customers, count_if(orders >= 2) AS repeat_customers,
          count_if(orders >= 2) / count(1) AS repeat_rate
        FROM (SELECT customer_key, year(min(order_date)) AS first_year,
                count(DISTINCT order_number) AS orders
              FROM {fact} WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
                AND order_number IS NOT NULL GROUP BY customer_key)
        GROUP BY first_year""", fact=fact)


REPEAT_PURCHASE_RATE_SQL = """
SELECT first_year, count(*) AS customers, count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
  (count(*) FILTER (WHERE orders >= 2)) / count(*) AS repeat_rate
FROM (SELECT customer_key, CAST(year(min(order_date)) AS INTEGER) AS first_year,
        count(DISTINCT order_number) AS orders
      FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
        AND order_number IS NOT NULL GROUP BY customer_key)
GROUP BY first_year
"""


def sales_with_version_asof(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with the product version valid on its order date (an as-of join).

    The versions of a product number travel as one array, latest start first and
    ties by lowest version id; a line takes the first one valid on its order
    date.  Each line meets one row, so lines are neither multiplied nor sorted.
    """
    return _sql(sales, f"""
        SELECT order_number, product_number, order_date, sales_amount, version.prd_id AS product_id,
          version.cat_id AS category_id, version.prd_cost AS cost, version.prd_line AS product_line
        FROM (SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number,
                s.sls_order_dt AS order_date, s.sls_sales AS sales_amount,
                get(filter(p.versions, v -> v.prd_start_dt <= s.sls_order_dt
                                            AND coalesce(v.prd_end_dt >= s.sls_order_dt, true)), 0) AS version
              FROM {{sales}} s
              LEFT JOIN (SELECT {match_key('prd_key')} AS k,
                           sort_array(collect_list(struct(-unix_date(prd_start_dt) AS latest, prd_id, cat_id,
                             prd_cost, prd_line, prd_start_dt, prd_end_dt))) AS versions
                         FROM {{products}} WHERE prd_start_dt IS NOT NULL AND prd_key IS NOT NULL GROUP BY 1) p
                ON {match_key('s.sls_prd_key')} = p.k)""", sales=sales, products=products)


SALES_WITH_VERSION_ASOF_SQL = """
, lines AS (SELECT *, row_number() OVER () AS _line FROM s_sales)
SELECT order_number, product_number, order_date, sales_amount, product_id, category_id, cost, product_line
FROM (SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number,
        s.sls_order_dt AS order_date, s.sls_sales AS sales_amount,
        v.prd_id AS product_id, v.cat_id AS category_id, v.prd_cost AS cost, v.prd_line AS product_line,
        row_number() OVER (PARTITION BY s._line ORDER BY v.prd_start_dt DESC, v.prd_id ASC) AS _pick
      FROM lines s
      LEFT JOIN (SELECT * FROM s_prd WHERE prd_start_dt IS NOT NULL) v
        ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(v.prd_key, ' '))
           AND v.prd_start_dt <= s.sls_order_dt
           AND (v.prd_end_dt IS NULL OR v.prd_end_dt >= s.sls_order_dt))
WHERE _pick = 1
"""

# Upper bounds (exclusive) of the age bands, with their labels; 65 and over is the last band.
AGE_BANDS = [(25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def age_band_sql(birth: str, on: str) -> str:
    age = (f"(year({on}) - year({birth}) - CASE WHEN month({on}) < month({birth}) OR "
           f"(month({on}) = month({birth}) AND day({on}) < day({birth})) THEN 1 ELSE 0 END)")
    bands = " ".join(f"WHEN {age} < {hi} THEN '{label}'" for hi, label in AGE_BANDS)
    return (f"CASE WHEN {birth} IS NULL OR {on} IS NULL OR {age} < 0 THEN 'unknown' "
            f"{bands} ELSE '65+' END")


def sales_by_age_band_gender(flat: DataFrame) -> DataFrame:
    """Sales by the customer's age band at order time and by gender."""
    return _sql(flat, f"""
        SELECT age_band, gender, coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount,
          count(1) AS lines, count(DISTINCT customer_key) AS customers
        FROM (SELECT *, {age_band_sql('birthdate', 'order_date')} AS age_band FROM {{flat}})
        GROUP BY age_band, gender""", flat=flat)


SALES_BY_AGE_BAND_GENDER_SQL = f"""
SELECT age_band, gender, coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount,
  count(*) AS lines, count(DISTINCT customer_key) AS customers
FROM (SELECT *, {age_band_sql('birthdate', 'order_date')} AS age_band FROM sales_flat)
GROUP BY age_band, gender
"""


def new_customers_per_month(customers: DataFrame) -> DataFrame:
    """Customers created per month and the cumulative count.

    The running sum is a window over months only (one row per calendar month),
    so its single partition is bounded by the calendar, not by the data.
    """
    return _sql(customers, """
        SELECT create_month, new_customers,
          sum(new_customers) OVER (ORDER BY create_month
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_customers
        FROM (SELECT trunc(cst_create_date, 'MM') AS create_month, count(1) AS new_customers
              FROM {customers} WHERE cst_create_date IS NOT NULL GROUP BY 1)""", customers=customers)


NEW_CUSTOMERS_PER_MONTH_SQL = """
SELECT create_month, new_customers,
  CAST(sum(new_customers) OVER (ORDER BY create_month
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_customers
FROM (SELECT date_trunc('month', cst_create_date)::DATE AS create_month, count(*) AS new_customers
      FROM s_cust WHERE cst_create_date IS NOT NULL GROUP BY 1)
"""


def product_pairs(raw_sales: DataFrame, min_orders: int = 20) -> DataFrame:
    """Pairs of products bought together in at least ``min_orders`` orders, with support.

    A pair can only reach ``min_orders`` if each of its products does, so
    orders are first reduced to their distinct products and then to products
    that are frequent on their own; only those are paired within an order.  The
    distinct products of all orders are stored, as they are read several times.
    """
    bought = pin(_sql(raw_sales, f"""
        SELECT DISTINCT sls_ord_num AS o, {match_key('sls_prd_key')} AS p FROM {{raw_sales}}
        WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL""", raw_sales=raw_sales), "order-products")
    return _sql(raw_sales, f"""
        WITH frequent AS (SELECT p FROM {{op}} GROUP BY p HAVING count(1) >= {int(min_orders)}),
             fop AS (SELECT op.o, op.p FROM {{op}} op LEFT SEMI JOIN frequent f ON op.p = f.p)
        SELECT a.p AS product_a, b.p AS product_b, count(1) AS orders,
          count(1) / (SELECT count(DISTINCT o) FROM {{op}}) AS support
        FROM fop a JOIN fop b ON a.o = b.o AND a.p < b.p
        GROUP BY a.p, b.p HAVING count(1) >= {int(min_orders)}""", op=bought)


PRODUCT_PAIRS_SQL = """
WITH op AS (SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key, ' ')) AS p FROM crm_sales_details
            WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders,
  count(*) / (SELECT count(DISTINCT o) FROM op) AS support
FROM op a JOIN op b ON a.o = b.o AND a.p < b.p
GROUP BY a.p, b.p HAVING count(*) >= 20
"""


def order_size_histogram(sales: DataFrame) -> DataFrame:
    """Orders by number of lines, with their sales amount."""
    return _sql(sales, """
        SELECT line_count, count(1) AS orders, coalesce(CAST(sum(amount) AS BIGINT), 0) AS sales_amount
        FROM (SELECT sls_ord_num, count(1) AS line_count, sum(sls_sales) AS amount
              FROM {sales} WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num)
        GROUP BY line_count""", sales=sales)


ORDER_SIZE_HISTOGRAM_SQL = """
SELECT line_count, count(*) AS orders, coalesce(CAST(sum(amount) AS BIGINT), 0) AS sales_amount
FROM (SELECT sls_ord_num, count(*) AS line_count, sum(sls_sales) AS amount
      FROM s_sales WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num)
GROUP BY line_count
"""


def revenue_pareto(fact: DataFrame) -> DataFrame:
    """Customers ranked by revenue with cumulative share, marking the first 80% of revenue.

    The ranking spans all customers, so it uses the distributed ranking
    operator rather than a window without partitions.
    """
    per_customer = _sql(fact, """
        SELECT customer_key, coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount
        FROM {fact} WHERE customer_key IS NOT NULL GROUP BY customer_key""", fact=fact)
    ranked, _, total = rank_with_running_sum(
        per_customer, "rank", ["-sales_amount", "customer_key"], "sales_amount", "_running")
    share = "CAST(NULL AS DOUBLE)" if total == 0 else f"_running / {float(total)!r}"
    prev = "CAST(NULL AS DOUBLE)" if total == 0 else f"(_running - sales_amount) / {float(total)!r}"
    return _sql(ranked, f"""
        SELECT customer_key, rank, sales_amount, {share} AS cumulative_share,
          (rank = 1 OR coalesce({prev} < 0.8, false)) AS in_top_80
        FROM {{ranked}}""", ranked=ranked)


REVENUE_PARETO_SQL = """
, c AS (SELECT customer_key, coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount
        FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key),
r AS (SELECT *, row_number() OVER (ORDER BY sales_amount DESC, customer_key ASC) AS rank,
        sum(sales_amount) OVER (ORDER BY sales_amount DESC, customer_key ASC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
        sum(sales_amount) OVER () AS total FROM c)
SELECT customer_key, rank, sales_amount,
  CASE WHEN total = 0 THEN NULL ELSE running / total END AS cumulative_share,
  (rank = 1 OR coalesce(CASE WHEN total = 0 THEN NULL ELSE (running - sales_amount) / total END < 0.8, false))
    AS in_top_80
FROM r
"""


def rfm_scores(fact: DataFrame, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary values per customer with 1-5 scores.

    Each measure ranks all customers (best first, ties by key) with the
    distributed numbering operator; score = 5 - floor(5 * (rank - 1) / N).
    """
    base = pin(_sql(fact, f"""
        SELECT customer_key, datediff(DATE'{as_of.isoformat()}', max(order_date)) AS recency_days,
          count(DISTINCT order_number) AS frequency,
          coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS monetary
        FROM {{fact}} WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
        GROUP BY customer_key""", fact=fact), "rfm")
    r = number_rows(base, "_rank", ["recency_days", "customer_key"])
    f = number_rows(base.select("customer_key", "frequency"), "_rank", ["-frequency", "customer_key"])
    m = number_rows(base.select("customer_key", "monetary"), "_rank", ["-monetary", "customer_key"])
    n = r.rows

    def score(alias: str) -> str:
        return f"CAST(5 - floor(5 * ({alias}._rank - 1) / {n}) AS INT)" if n else "CAST(NULL AS INT)"

    return _sql(base, f"""
        SELECT r.customer_key, r.recency_days, r.frequency, r.monetary,
          {score('r')} AS r_score, {score('f')} AS f_score, {score('m')} AS m_score
        FROM {{r}} r JOIN {{f}} f ON r.customer_key = f.customer_key
        JOIN {{m}} m ON r.customer_key = m.customer_key""", r=r.df, f=f.df, m=m.df)


RFM_SCORES_SQL = """
, b AS (SELECT customer_key, CAST(DATE '2026-01-01' - max(order_date) AS INTEGER) AS recency_days,
          count(DISTINCT order_number) AS frequency,
          coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS monetary
        FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key),
r AS (SELECT *, row_number() OVER (ORDER BY recency_days ASC, customer_key ASC) AS rr,
        row_number() OVER (ORDER BY frequency DESC, customer_key ASC) AS fr,
        row_number() OVER (ORDER BY monetary DESC, customer_key ASC) AS mr,
        count(*) OVER () AS n FROM b)
SELECT customer_key, recency_days, frequency, monetary,
  CAST(5 - floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
  CAST(5 - floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
  CAST(5 - floor(5 * (mr - 1) / n) AS INTEGER) AS m_score
FROM r
"""


def inter_purchase_intervals(sales: DataFrame) -> DataFrame:
    """Per customer id: distinct order days and the mean and longest gap between them.

    Lines are reduced to distinct (customer, day) before the window, so even a
    customer with a large share of all lines has at most one row per day.
    """
    return _sql(sales, """
        SELECT customer_id, count(1) AS order_days, avg(gap) AS avg_gap_days, max(gap) AS max_gap_days
        FROM (SELECT sls_cust_id AS customer_id,
                datediff(d, lag(d) OVER (PARTITION BY sls_cust_id ORDER BY d)) AS gap
              FROM (SELECT DISTINCT sls_cust_id, sls_order_dt AS d FROM {sales}
                    WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL))
        GROUP BY customer_id""", sales=sales)


INTER_PURCHASE_INTERVALS_SQL = """
SELECT customer_id, count(*) AS order_days, avg(gap) AS avg_gap_days, max(gap) AS max_gap_days
FROM (SELECT sls_cust_id AS customer_id,
        CAST(d - lag(d) OVER (PARTITION BY sls_cust_id ORDER BY d) AS INTEGER) AS gap
      FROM (SELECT DISTINCT sls_cust_id, sls_order_dt AS d FROM s_sales
            WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL))
GROUP BY customer_id
"""


def product_line_mix(flat: DataFrame) -> DataFrame:
    """Sales per order year and product line with each line's share of the year's total."""
    return _sql(flat, """
        SELECT order_year, product_line, sales_amount, quantity,
          CASE WHEN year_total = 0 THEN NULL ELSE sales_amount / year_total END AS share
        FROM (SELECT *, sum(sales_amount) OVER (PARTITION BY order_year) AS year_total
              FROM (SELECT year(order_date) AS order_year, product_line,
                      coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount,
                      coalesce(CAST(sum(quantity) AS BIGINT), 0) AS quantity
                    FROM {flat} WHERE order_date IS NOT NULL GROUP BY 1, 2))""", flat=flat)


PRODUCT_LINE_MIX_SQL = """
SELECT order_year, product_line, sales_amount, quantity,
  CASE WHEN year_total = 0 THEN NULL ELSE sales_amount / year_total END AS share
FROM (SELECT *, sum(sales_amount) OVER (PARTITION BY order_year) AS year_total
      FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_line,
              coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount,
              coalesce(CAST(sum(quantity) AS BIGINT), 0) AS quantity
            FROM sales_flat WHERE order_date IS NOT NULL GROUP BY 1, 2))
"""


def unit_price_history(sales: DataFrame) -> DataFrame:
    """Per product number and order year: lowest, highest and mean repaired unit price."""
    return _sql(sales, f"""
        SELECT {match_key('sls_prd_key')} AS product_number, year(sls_order_dt) AS order_year,
          count(1) AS lines, min(sls_price) AS min_price, max(sls_price) AS max_price,
          avg(sls_price) AS avg_price
        FROM {{sales}} WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_price IS NOT NULL
        GROUP BY 1, 2""", sales=sales)


UNIT_PRICE_HISTORY_SQL = """
SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, CAST(year(sls_order_dt) AS INTEGER) AS order_year,
  count(*) AS lines, min(sls_price) AS min_price, max(sls_price) AS max_price, avg(sls_price) AS avg_price
FROM s_sales WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_price IS NOT NULL
GROUP BY 1, 2
"""


def first_purchase_category(flat: DataFrame) -> DataFrame:
    """Which category customers first buy from and their lifetime spend, per first category."""
    return _sql(flat, """
        WITH f AS (SELECT customer_key, order_date, category, sales_amount FROM {flat}
                   WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
             per_customer AS (SELECT customer_key, min(order_date) AS first_day,
                                coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS lifetime
                              FROM f GROUP BY customer_key),
             first_day_sums AS (
               SELECT f.customer_key, f.category, sum(coalesce(f.sales_amount, 0)) AS amount
               FROM f JOIN per_customer p ON f.customer_key = p.customer_key AND f.order_date = p.first_day
               GROUP BY f.customer_key, f.category),
             firsts AS (SELECT customer_key, min(struct(-amount AS a, category AS c)).c AS first_category
                        FROM first_day_sums GROUP BY customer_key)
        SELECT x.first_category, count(1) AS customers, CAST(sum(p.lifetime) AS BIGINT) AS lifetime_amount,
          sum(p.lifetime) / count(1) AS avg_lifetime_amount
        FROM firsts x JOIN per_customer p ON x.customer_key = p.customer_key
        GROUP BY x.first_category""", flat=flat)


FIRST_PURCHASE_CATEGORY_SQL = """
, f AS (SELECT customer_key, order_date, category, sales_amount FROM sales_flat
        WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
per_customer AS (SELECT customer_key, min(order_date) AS first_day,
                   coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS lifetime FROM f GROUP BY customer_key),
first_day_sums AS (
  SELECT f.customer_key, f.category, sum(coalesce(f.sales_amount, 0)) AS amount
  FROM f JOIN per_customer p ON f.customer_key = p.customer_key AND f.order_date = p.first_day
  GROUP BY f.customer_key, f.category),
firsts AS (SELECT customer_key, category AS first_category FROM (
             SELECT *, row_number() OVER (PARTITION BY customer_key
                                          ORDER BY amount DESC, category ASC NULLS FIRST) AS rn
             FROM first_day_sums) WHERE rn = 1)
SELECT x.first_category, count(*) AS customers, CAST(sum(p.lifetime) AS BIGINT) AS lifetime_amount,
  sum(p.lifetime) / count(*) AS avg_lifetime_amount
FROM firsts x JOIN per_customer p ON x.customer_key = p.customer_key
GROUP BY x.first_category
"""


def monthly_active_customers(sales: DataFrame) -> DataFrame:
    """Per month: ordering customers, split into first-time and returning."""
    return _sql(sales, """
        WITH a AS (SELECT DISTINCT sls_cust_id AS c, trunc(sls_order_dt, 'MM') AS m FROM {sales}
                   WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
             f AS (SELECT c, min(m) AS first_month FROM a GROUP BY c)
        SELECT a.m AS order_month, count(1) AS active_customers,
          count_if(a.m = f.first_month) AS new_customers,
          count(1) - count_if(a.m = f.first_month) AS returning_customers
        FROM a JOIN f ON a.c = f.c GROUP BY a.m""", sales=sales)


MONTHLY_ACTIVE_CUSTOMERS_SQL = """
, a AS (SELECT DISTINCT sls_cust_id AS c, date_trunc('month', sls_order_dt)::DATE AS m FROM s_sales
        WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
f AS (SELECT c, min(m) AS first_month FROM a GROUP BY c)
SELECT a.m AS order_month, count(*) AS active_customers,
  count(*) FILTER (WHERE a.m = f.first_month) AS new_customers,
  count(*) - count(*) FILTER (WHERE a.m = f.first_month) AS returning_customers
FROM a JOIN f ON a.c = f.c GROUP BY a.m
"""


def late_delivery_by_category(flat: DataFrame) -> DataFrame:
    """Per category: lines with ship and due dates, lines shipped after due, and the late rate."""
    return _sql(flat, """
        SELECT category, count(1) AS measured_lines, count_if(shipping_date > due_date) AS late_lines,
          count_if(shipping_date > due_date) / count(1) AS late_rate
        FROM {flat} WHERE shipping_date IS NOT NULL AND due_date IS NOT NULL GROUP BY category""", flat=flat)


LATE_DELIVERY_BY_CATEGORY_SQL = """
SELECT category, count(*) AS measured_lines, count(*) FILTER (WHERE shipping_date > due_date) AS late_lines,
  (count(*) FILTER (WHERE shipping_date > due_date)) / count(*) AS late_rate
FROM sales_flat WHERE shipping_date IS NOT NULL AND due_date IS NOT NULL GROUP BY category
"""


def product_margin(flat: DataFrame) -> DataFrame:
    """Gross margin per current product: sales minus cost times quantity, with the margin rate."""
    return _sql(flat, """
        SELECT product_key, product_number, category, sales_amount, cost_amount,
          sales_amount - cost_amount AS margin,
          CASE WHEN sales_amount = 0 THEN NULL ELSE (sales_amount - cost_amount) / sales_amount END
            AS margin_rate
        FROM (SELECT product_key, product_number, category,
                coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount,
                coalesce(sum(CAST(cost AS BIGINT) * quantity), 0) AS cost_amount
              FROM {flat} WHERE product_key IS NOT NULL GROUP BY product_key, product_number, category)""",
                flat=flat)


PRODUCT_MARGIN_SQL = """
SELECT product_key, product_number, category, sales_amount, cost_amount,
  sales_amount - cost_amount AS margin,
  CASE WHEN sales_amount = 0 THEN NULL ELSE (sales_amount - cost_amount) / sales_amount END AS margin_rate
FROM (SELECT product_key, product_number, category,
        coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount,
        coalesce(CAST(sum(CAST(cost AS BIGINT) * quantity) AS BIGINT), 0) AS cost_amount
      FROM sales_flat WHERE product_key IS NOT NULL GROUP BY product_key, product_number, category)
"""


def category_share_of_wallet(flat: DataFrame) -> DataFrame:
    """Per customer and category: the amount spent and its share of the customer's total (null when that is 0)."""
    return _sql(flat, """
        WITH spent AS (SELECT customer_key, category, coalesce(CAST(sum(sales_amount) AS BIGINT), 0L) AS sales_amount
                       FROM {flat} WHERE customer_key IS NOT NULL GROUP BY customer_key, category)
        SELECT customer_key, category, sales_amount,
          CAST(sales_amount AS DOUBLE) / nullif(sum(sales_amount) OVER (PARTITION BY customer_key), 0) AS share
        FROM spent""", flat=flat)


def sales_reconciliation(raw: DataFrame, cleaned: DataFrame, fact: DataFrame) -> DataFrame:
    """Per order month: recorded revenue, what repairs changed, what repeated dimension rows added, and the result.

    Cleaning keeps a line's dates apart from its amounts, so the recorded amounts
    get their month from the same integer date that the cleaned ones do.
    """
    month = "trunc(" + parse_int_date("sls_order_dt") + ", 'MM')"
    return _sql(raw, f"""
        SELECT order_month, sum(recorded) AS recorded_amount, sum(repaired) - sum(recorded) AS repair_change,
          sum(gold) - sum(repaired) AS fanout_change, sum(gold) AS gold_amount
        FROM (SELECT {month} AS order_month, coalesce(CAST(sls_sales AS BIGINT), 0L) AS recorded, 0L AS repaired, 0L AS gold
              FROM {{raw}}
              UNION ALL SELECT trunc(sls_order_dt, 'MM'), 0L, coalesce(CAST(sls_sales AS BIGINT), 0L), 0L FROM {{cleaned}}
              UNION ALL SELECT trunc(order_date, 'MM'), 0L, 0L, coalesce(CAST(sales_amount AS BIGINT), 0L) FROM {{fact}})
        GROUP BY order_month""", raw=raw, cleaned=cleaned, fact=fact)


# Reports that are stored with every gold run for dashboards; all read the flat sales table but the
# lifetime value, which reads the fact.
STANDING = {
    "monthly_sales_by_country": monthly_sales_by_country,
    "yearly_category_growth": yearly_category_growth,
    "top_products_per_category": top_products_per_category,
    "top_customers_per_country": top_customers_per_country,
    "product_margin": product_margin,
    "customer_lifetime_value": customer_lifetime_value,
}

PUBLISH_REPORTS_SQL = ", " + ", ".join(
    f"r_{name} AS ({sql.strip().removeprefix(',').strip()})" for name, sql in {
        "monthly_sales_by_country": MONTHLY_SALES_BY_COUNTRY_SQL, "yearly_category_growth": YEARLY_CATEGORY_GROWTH_SQL,
        "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL, "top_customers_per_country": TOP_CUSTOMERS_PER_COUNTRY_SQL,
        "product_margin": PRODUCT_MARGIN_SQL, "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL}.items()) + " ".join(
    f"{' UNION ALL' if k else ''} SELECT '{name}' AS name, count(*) AS row_count, coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount FROM r_{name}"
    for k, name in enumerate(STANDING))
