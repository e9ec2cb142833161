"""Versioned dimensions, the fact keyed to them, and reports checked against laws and hand-made rows."""

import datetime as dt

from starforge import jobs
from starforge.plans.versions import fact_by_version
from tests.conftest import data_root


def test_versioned_dimensions_number_every_row(spark):
    root = data_root("sf0.001")
    customers, products = jobs.customer_scd2_dimension(spark, root), jobs.product_scd2_dimension(spark, root)
    for table, key in ((customers, "customer_version_key"), (products, "product_version_key")):
        keys = sorted(r[0] for r in table.select(key).collect())
        assert keys == list(range(1, len(keys) + 1))
    assert customers.count() == jobs.customer_history(spark, root).count()
    assert customers.where("is_current").groupBy("customer_id").count().where("count <> 1").isEmpty()
    assert products.where("is_current").count() <= jobs.gold_dim_products(spark, root).count()


def test_sales_take_the_version_valid_on_the_order_date(spark):
    day = dt.date.fromisoformat
    products = spark.createDataFrame(
        [(1, "P1", day("2020-01-01"), day("2020-12-31")), (2, "p1 ", day("2020-06-01"), None), (3, "P1", day("2020-06-01"), None),
         (4, "P1", None, None)], "product_version_key long, product_number string, valid_from date, valid_to date")
    customers = spark.createDataFrame([(7, 1, day("2020-03-01"), None)],
                                      "customer_version_key long, customer_id int, valid_from date, valid_to date")
    sales = spark.createDataFrame(
        [("a", "P1", 1, day("2019-12-31")), ("b", "P1", 1, day("2020-02-01")), ("c", "P1", 1, day("2020-07-01")),
         ("d", "P1", None, None), ("e", None, 1, day("2021-01-01")), ("c", "P1", 1, day("2020-07-01"))],
        "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date").selectExpr(
        "*", "sls_order_dt AS sls_ship_dt", "sls_order_dt AS sls_due_dt", "1 AS sls_sales", "1 AS sls_quantity", "1 AS sls_price")
    found = sorted((r.order_number, r.product_version_key, r.customer_version_key)
                   for r in fact_by_version(sales, products, customers).collect())
    assert found == [("a", None, None), ("b", 1, None), ("c", 2, 7), ("c", 2, 7), ("d", None, None), ("e", None, 7)]


def test_shares_and_reconciliation_add_up(spark):
    root = data_root("sf0.001")
    shares = jobs.category_share_of_wallet(spark, root).where("share IS NOT NULL").groupBy("customer_key").sum("share").collect()
    assert shares and all(abs(r[1] - 1) < 1e-9 for r in shares)
    months = jobs.sales_reconciliation(spark, root).collect()
    assert sum(r.gold_amount for r in months) == jobs.gold_fact_sales(spark, root).selectExpr("sum(sales_amount)").first()[0]
    assert all(r.recorded_amount + r.repair_change + r.fanout_change == r.gold_amount for r in months)


def test_delivery_latency_counts_accepted_lines(spark):
    root = data_root("sf0.01")
    rows = jobs.delivery_latency_report(spark, root).collect()
    assert rows and {r.feed for r in rows} == {"sales_details"}
    assert all(r.min_lag_days <= r.median_lag_days <= r.max_lag_days for r in rows if r.dated_lines)
    assert sum(r.lines for r in rows) <= jobs.parse_sales_feed(spark, root).count()
