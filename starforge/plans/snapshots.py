"""Customer features as they stood on past dates, for models that predict what customers do next."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

WINDOW_DAYS = 365
HORIZON_DAYS = 90
QUARTERS = tuple(dt.date(year, month, 1) for year in range(2019, 2026) for month in (1, 4, 7, 10))


def customer_feature_snapshots(sales: DataFrame, history: DataFrame, dates: Sequence[dt.date] = QUARTERS) -> DataFrame:
    """One row per date and customer who had ordered before it: features known then, and whether they ordered soon after.

    ``sales`` are silver order lines and ``history`` the customers' versions.
    Order dates on or after a snapshot only decide ``ordered_next_90d``.

    Lines are combined by customer, day and order before anything else, so a very
    large customer is spread over many tasks.  An order day then meets only the
    few snapshots whose window or horizon holds it.  What is left are at most
    ``dates`` rows for each customer, over which first and last order days are
    carried; snapshots without an order in their window are filled in from the
    row before.  Rows are stored by date, so that reading one date skips the others.
    """
    days = "array(" + ", ".join(f"DATE'{d.isoformat()}'" for d in sorted(set(dates))) + ")"
    return sales.sparkSession.sql(
        f"""WITH orders AS (
              SELECT sls_cust_id AS customer_id, sls_order_dt AS day, sls_ord_num AS number, sum(sls_sales) AS amount
              FROM {{sales}} WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1, 2, 3),
            met AS (
              SELECT *, explode(filter({days}, d -> d > date_sub(day, {HORIZON_DAYS}) AND d <= day
                                                 OR d > day AND (d <= date_add(day, {WINDOW_DAYS}) OR d = {days}[0]))) AS snapshot_date
              FROM orders),
            seen AS (
              SELECT *, day < snapshot_date AS before, day < snapshot_date AND day >= date_sub(snapshot_date, {WINDOW_DAYS}) AS recent
              FROM met),
            active AS (
              SELECT customer_id, snapshot_date, min(CASE WHEN before THEN day END) AS first_day, max(CASE WHEN before THEN day END) AS last_day,
                count(DISTINCT CASE WHEN recent THEN number END) AS orders, sum(CASE WHEN recent THEN amount END) AS amount,
                bool_or(NOT before) AS again
              FROM seen GROUP BY 1, 2),
            carried AS (
              SELECT *, min(first_day) OVER up_to AS first_order, max(last_day) OVER up_to AS last_order,
                lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS next_active
              FROM active
              WINDOW up_to AS (PARTITION BY customer_id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING)),
            filled AS (
              SELECT customer_id, first_order, last_order, day AS snapshot_date, day = snapshot_date AS own, orders, amount, again
              FROM carried LATERAL VIEW explode(filter({days}, d -> d >= snapshot_date AND coalesce(d < next_active, true))) AS day
              WHERE first_order IS NOT NULL)
            SELECT /*+ REBALANCE(snapshot_date) */ f.snapshot_date, f.customer_id,
              datediff(f.snapshot_date, f.first_order) AS days_since_first_order,
              datediff(f.snapshot_date, f.last_order) AS days_since_last_order,
              if(f.own, f.orders, 0L) AS orders_365d, if(f.own, coalesce(f.amount, 0L), 0L) AS amount_365d,
              h.cst_marital_status AS marital_status, h.cst_gndr AS gender, f.own AND f.again AS ordered_next_90d
            FROM filled f LEFT JOIN {{history}} h
              ON f.customer_id = h.cst_id AND h.valid_from < f.snapshot_date AND coalesce(h.valid_to >= date_sub(f.snapshot_date, 1), true)
            SORT BY snapshot_date, customer_id""", sales=sales, history=history)


def customer_feature_snapshots_sql() -> str:
    """DuckDB SQL of the same table: every snapshot against every earlier and later order line."""
    from starforge.plans.customers import CUSTOMER_HISTORY_SQL
    return f"""{CUSTOMER_HISTORY_SQL.replace("SELECT cst_id, cst_key, trim(", ", history AS (SELECT cst_id, cst_key, trim(", 1)}),
    days AS (SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2025-10-01', INTERVAL 3 MONTH)) AS DATE) AS d),
    lines AS (SELECT sls_cust_id AS c, CAST(sls_order_dt AS DATE) AS o, sls_ord_num AS n, sls_sales AS a
              FROM s_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
    features AS (
      SELECT d, c, d - min(o) AS first_days, d - max(o) AS last_days,
        count(DISTINCT n) FILTER (WHERE d - o <= 365) AS orders, coalesce(sum(a) FILTER (WHERE d - o <= 365), 0) AS amount
      FROM days JOIN lines ON o < d GROUP BY d, c)
    SELECT d AS snapshot_date, c AS customer_id, CAST(first_days AS INTEGER) AS days_since_first_order,
      CAST(last_days AS INTEGER) AS days_since_last_order, orders AS orders_365d, CAST(amount AS BIGINT) AS amount_365d,
      h.cst_marital_status AS marital_status, h.cst_gndr AS gender,
      EXISTS (SELECT 1 FROM lines l WHERE l.c = f.c AND l.o >= f.d AND l.o <= f.d + 89) AS ordered_next_90d
    FROM features f LEFT JOIN history h ON h.cst_id = f.c AND h.valid_from <= f.d - 1 AND (h.valid_to IS NULL OR h.valid_to >= f.d - 1)"""
