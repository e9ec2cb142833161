"""Plans and results that must hold for skewed and empty tables."""

import datetime as dt

from starforge.operators.ordinal import Numbered
from starforge.plans import gold, marts, versions
from starforge.plans.partitioned import with_order_year
from starforge.plans.quality import column_profile
from starforge.sources.deliveries import feed_quarantine


def test_a_large_year_can_be_split(spark):
    fact = spark.range(10).selectExpr("id", "DATE'2024-05-01' AS order_date")
    plan = with_order_year(fact)._jdf.queryExecution().executedPlan().toString()
    assert "REBALANCE_PARTITIONS_BY_COL" in plan


def test_an_empty_table_is_profiled(spark):
    found = column_profile({"t": spark.createDataFrame([], "a int, b string")}).collect()
    assert sorted((r.table_name, r.column_name, r.rows, r.distinct_values) for r in found) == [("t", "a", 0, 0), ("t", "b", 0, 0)]


def test_line_ends_in_numbers_and_the_smallest_int(spark):
    """Made-up delivery lines: one ends in two carriage returns, one has the smallest int as its price."""
    name = "source_crm/sales_details/2025-11-03/a.csv"
    lines = [(name, 2, "SO1,P,1,20250101,20250102,20250103,5,1,5\r\r"), (name, 3, "SO1,P,1,20250101,20250102,20250103,5,-1,-2147483648"),
             (name, 4, "SO1,P,1,20250101,20250102,20250103,5,1,-2147483648")]
    table = spark.createDataFrame(lines, "file_name string, line_no int, line string").selectExpr(
        "*", "TIMESTAMP_NTZ'2025-11-03 00:00:00' AS received_at")
    assert {r.line_no: r.reason for r in feed_quarantine(table).collect()} == {2: "bad_number", 4: "overflow"}


def test_values_of_a_column_are_counted_before_they_meet(spark):
    plan = column_profile({"t": spark.createDataFrame([(1, "a")], "a int, b string")})._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")


def test_sales_are_not_sorted_to_meet_a_large_dimension(spark, monkeypatch):
    sales = spark.createDataFrame([("SO1", "p-1 ", 7), ("SO2", "P-1", None), ("SO3", None, 8)],
                                  "sls_ord_num string, sls_prd_key string, sls_cust_id bigint")
    products = Numbered(spark.createDataFrame([(1, "P-1"), (2, None)], "product_key bigint, product_number string"), 2)
    customers = Numbered(spark.createDataFrame([(1, 7), (2, 9)], "customer_key bigint, customer_id bigint"), 2)
    monkeypatch.setattr(gold, "BROADCAST_ROWS", 1)
    found = gold.match_sales_to_dimensions(sales, products, customers, "s.sls_ord_num, p.product_key, c.customer_key")
    assert sorted(map(tuple, found.collect())) == [("SO1", 1, 1), ("SO2", 1, None), ("SO3", None, None)]
    assert found._jdf.queryExecution().sparkPlan().toString().count("ShuffledHashJoin") == 2


def test_sales_stay_in_place_for_a_dimension_that_can_be_broadcast(spark, monkeypatch):
    """Whatever Spark's own limit is; and lines move to a large dimension before they get the other's attributes."""
    sales = spark.createDataFrame([("SO1", "p-1 ", 7), ("SO2", "P-1", None), ("SO3", None, 8)],
                                  "sls_ord_num string, sls_prd_key string, sls_cust_id bigint")
    products = Numbered(spark.createDataFrame([(1, "P-1")], "product_key bigint, product_number string"), 1)
    customers = Numbered(spark.createDataFrame([(1, 7), (2, 9)], "customer_key bigint, customer_id bigint"), 2)

    def joins():
        found = gold.match_sales_to_dimensions(sales, products, customers, "s.sls_ord_num, p.product_number, c.customer_key")
        assert sorted(map(tuple, found.collect())) == [("SO1", "P-1", 1), ("SO2", "P-1", None), ("SO3", None, None)]
        return [w for w in found._jdf.queryExecution().sparkPlan().toString().split() if w.endswith("Join")]

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert joins() == ["BroadcastHashJoin", "BroadcastHashJoin"]
        monkeypatch.setattr(gold, "BROADCAST_ROWS", 1)
        assert joins() == ["BroadcastHashJoin", "ShuffledHashJoin"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_sales_meet_customers_last_if_both_dimensions_are_large(spark, monkeypatch):
    """Reports aggregate lines where they moved last, and there a popular product's lines would share a task."""
    sales = spark.createDataFrame([("SO1", "p-1 ", 7), ("SO2", "P-1", None), ("SO3", None, 8)],
                                  "sls_ord_num string, sls_prd_key string, sls_cust_id bigint")
    products = Numbered(spark.createDataFrame([(1, "P-1"), (2, "P-2")], "product_key bigint, product_number string"), 2)
    customers = Numbered(spark.createDataFrame([(1, 7), (2, 9)], "customer_key bigint, customer_id bigint"), 2)
    fact = spark.createDataFrame([("SO1", 1, 1), ("SO2", 1, None), ("SO3", None, None)], "order_number string, product_key bigint, customer_key bigint")
    monkeypatch.setattr(gold, "BROADCAST_ROWS", 1)
    monkeypatch.setattr(marts, "ATTRIBUTES_SELECT", "p.product_number, c.customer_id")
    for found in (gold.match_sales_to_dimensions(sales, products, customers, "s.sls_ord_num, p.product_number, c.customer_id"),
                  marts.flat_from_star(fact, products.df, customers.df).select("order_number", "product_number", "customer_id")):
        last = next(x for x in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "ShuffledHashJoin" in x)
        assert "customer_" in last
        assert sorted(map(tuple, found.collect())) == [("SO1", "P-1", 7), ("SO2", "P-1", None), ("SO3", None, None)]


def test_orders_with_the_same_cells_are_widened_once(spark):
    rows = [(f"SO{n}", n % 3, dt.date(2024, 5, 1), "France", category, 10, 1) for n in range(6) for category in ("Bikes", "Hats")]
    flat = spark.createDataFrame(rows, "order_number string, customer_key bigint, order_date date, country string, category string, "
                                       "sales_amount int, quantity int")
    cube = marts.sales_cube(flat, marts.customer_months(flat))
    assert "Aggregate [cells" in cube._jdf.queryExecution().optimizedPlan().toString()
    found = {(r.period_level, r.all_countries, r.category): (r.lines, r.orders, r.customers) for r in cube.collect()}
    assert len(found) == 24
    assert all(found[key] == ((12 if key[2] is None else 6), 6, 3) for key in found)


def test_versions_are_collected_before_sales_meet_them(spark):
    """Spark splits the lines of one account only if the other side of the join is not still being grouped."""
    day = dt.date
    sales = spark.createDataFrame([("SO1", "p-1", 7, day(2024, 5, 1)), ("SO2", "P-1", 7, day(2023, 5, 1)), ("SO3", None, None, None)],
                                  "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date").selectExpr(
        "*", "sls_order_dt AS sls_ship_dt", "sls_order_dt AS sls_due_dt", "1 AS sls_sales", "1 AS sls_quantity", "1 AS sls_price")
    spans = [(1, day(2023, 1, 1), day(2023, 12, 31)), (2, day(2024, 1, 1), None)]
    products = spark.createDataFrame([("P-1", *s) for s in spans], "product_number string, product_version_key bigint, valid_from date, valid_to date")
    customers = spark.createDataFrame([(7, *s) for s in spans], "customer_id bigint, customer_version_key bigint, valid_from date, valid_to date")
    fact = versions.fact_by_version(sales, products, customers)
    assert "Aggregate" not in fact._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r[0], r[1], r[2]) for r in fact.collect()) == [("SO1", 2, 2), ("SO2", 1, 1), ("SO3", None, None)]
