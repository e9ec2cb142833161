"""Approximate aggregates for dashboards over very large histories.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
percentile sketch: both merge partial sketches from every partition, so a hot
month or category costs one small sketch per task rather than a shuffle of its
rows.  Heavy hitters are counted exactly with a partial aggregate, which is
cheaper than any sketch here because products are few compared with lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starforge.functions.cleanse import match_key

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% error
# is five standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_monthly(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per order month: exact lines and the estimated number of distinct ordering customers."""
    return sales.sparkSession.sql(
        f"""SELECT trunc(sls_order_dt, 'MM') AS order_month, count(1) AS lines,
              CAST(approx_count_distinct(sls_cust_id, {rsd}) AS DOUBLE) AS approx_customers
            FROM {{sales}} WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1""",
        sales=sales)


def approx_order_value_quantiles(flat: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category: lines and approximate median, 90th and 99th percentile of the line amount."""
    return flat.sparkSession.sql(
        f"""SELECT category, lines, CAST(q[0] AS DOUBLE) AS p50, CAST(q[1] AS DOUBLE) AS p90,
              CAST(q[2] AS DOUBLE) AS p99
            FROM (SELECT category, count(1) AS lines,
                    percentile_approx(sales_amount, array(0.5, 0.9, 0.99), {int(accuracy)}) AS q
                  FROM {{flat}} WHERE sales_amount IS NOT NULL GROUP BY category)""", flat=flat)


def approx_top_products(raw_sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts."""
    return raw_sales.sparkSession.sql(
        f"""SELECT product_number, CAST(n AS DOUBLE) AS approx_lines FROM (
              SELECT {match_key('sls_prd_key')} AS product_number, count(1) AS n FROM {{raw}}
              WHERE sls_prd_key IS NOT NULL GROUP BY 1)
            WHERE n >= {share} * (SELECT count(1) FROM {{raw}})""", raw=raw_sales)


APPROX_TOP_PRODUCTS_SQL = """
SELECT product_number, CAST(n AS DOUBLE) AS approx_lines FROM (
  SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, count(*) AS n FROM crm_sales_details
  WHERE sls_prd_key IS NOT NULL GROUP BY 1)
WHERE n >= 0.01 * (SELECT count(*) FROM crm_sales_details)
"""
