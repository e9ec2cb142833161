"""The sales fact stored partitioned by order year, so yearly reports read only their years."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_order_year(fact: DataFrame) -> DataFrame:
    """The fact plus ``order_year`` (null for lines without an order date, their own partition).

    Rows are clustered by year before the write, so each task writes few
    partition folders; Spark splits a year that is too large for one task.
    """
    return fact.sparkSession.sql(
        """SELECT /*+ REBALANCE(order_year) */ * FROM (SELECT *, year(order_date) AS order_year FROM {fact})""", fact=fact)


def rows_per_partition(stored: DataFrame) -> DataFrame:
    """Rows in each stored year partition, read back from the written table."""
    return stored.sparkSession.sql(
        "SELECT CAST(order_year AS INT) AS order_year, count(1) AS rows FROM {t} GROUP BY order_year",
        t=stored)


PARTITIONED_FACT_WRITE_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS rows FROM fact_sales GROUP BY 1
"""
