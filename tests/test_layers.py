"""Warehouse layer jobs on small hand-made CSV feeds: reruns, failures, resumes, audit."""

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from starforge.plans.layers import Warehouse
from starforge.schemas import FEED_FILES

# Made-up feed files: a few customers, products and order lines with typical dirt.
FEEDS = {
    "crm_cust_info": ["cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
                      "1,CU1,Old,Row,S,M,2020-01-01", "1,CU1, Ada ,Reed ,m,F,2021-01-01",
                      "2,CU2,Bo,Lund,S,,2020-06-01", ",CU9,No,Id,S,F,2020-01-01"],
    "crm_prd_info": ["prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
                     "10,AB-CD-P-1,Lamp v1,5,R,2020-01-01 00:00:00,2019-01-01 00:00:00",
                     "11,AB-CD-P-1,Lamp v2,6,R ,2021-03-01 08:00:00,"],
    "crm_sales_details": ["sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,"
                          "sls_quantity,sls_price",
                          "SO1,P-1,1,20200601,20200605,20200610,20,2,10", "SO2,P-9,2,0,5489,20210410,7,2,"],
    "erp_cust_az12": ["CID,BDATE,GEN", "NASCU1,1980-05-05,Male", "CU2,2999-01-01, m "],
    "erp_loc_a101": ["CID,CNTRY", "CU-1,DE", "CU-2 , "],
    "erp_cat_g1v2": ["ID,CAT,SUBCAT,MAINTENANCE", "AB_CD,Gear,Lamps,Yes"],
}


def write_feeds(feeds) -> str:
    root = tempfile.mkdtemp(prefix="feeds-")
    for table, lines in feeds.items():
        path = os.path.join(root, FEED_FILES[table])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    return root


def snapshot(house, layer, table):
    return sorted(tuple(r) for r in house.read(layer, table).collect())


def test_refresh_publishes_three_layers_and_reruns_equal(spark):
    house = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    source = write_feeds(FEEDS)
    first = house.refresh(source, run_id="run-a")
    assert first[("bronze", "crm_cust_info")] == 4 and first[("silver", "crm_cust_info")] == 2
    assert first[("gold", "fact_sales")] == 2
    before = {t: snapshot(house, "gold", t) for t in ("dim_customers", "dim_products", "fact_sales")}
    house.refresh(source, run_id="run-b")
    assert house.published_run("gold") == "run-b"
    assert {t: snapshot(house, "gold", t) for t in before} == before
    audit = house.audit().where("run_id = 'run-b'").collect()
    assert len(audit) == 18 and {a.status for a in audit} == {"ok"}
    layer_rows = {a.layer: a.rows for a in audit if a.table_name is None}
    assert layer_rows["gold"] == sum(a.rows for a in audit if a.layer == "gold" and a.table_name)


def test_failed_load_is_audited_raised_and_keeps_previous_run(spark):
    house = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    house.refresh(write_feeds(FEEDS), run_id="good")
    broken = dict(FEEDS)
    broken["crm_sales_details"] = FEEDS["crm_sales_details"] + ["SO3,P-1,x,20200601,,,1,1,1"]
    with pytest.raises((PySparkException, Py4JJavaError)):
        house.refresh(write_feeds(broken), run_id="bad")
    assert house.published_run("gold") == "good" and house.published_run("bronze") == "good"
    failed = house.audit().where("run_id = 'bad' AND status = 'failed'").collect()
    assert {(f.layer, f.table_name) for f in failed} == {("bronze", "crm_sales_details"), ("bronze", None)}
    assert all(f.message and f.error_class for f in failed)
    assert len(house.read("gold", "fact_sales").collect()) == 2


def test_restart_with_same_run_id_keeps_committed_tables(spark):
    house = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    source = write_feeds(FEEDS)
    house.load_bronze(source, "resume", publish=False)
    counts = house.refresh(source, run_id="resume")
    assert counts[("gold", "fact_sales")] == 2
    assert house.published_run("silver") == "resume"


def test_new_warehouse_is_readable_and_empty(spark):
    from starforge.schemas import GOLD
    house = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    house.create_empty()
    fact = house.read("gold", "fact_sales")
    assert fact.count() == 0 and fact.schema.names == GOLD["fact_sales"].names
    assert set(house.register_views()) >= {"gold_fact_sales", "silver_crm_cust_info", "bronze_erp_loc_a101"}
    assert spark.sql("SELECT count(*) FROM gold_dim_customers").collect()[0][0] == 0


def test_a_snapshot_keeps_reading_one_run(spark):
    house, source = Warehouse(spark, tempfile.mkdtemp(prefix="wh-")), write_feeds(FEEDS)
    house.refresh(source, run_id="first")
    before = house.snapshot()
    house.refresh(source, run_id="second")
    files = [f for t in before.tables("gold") for f in before.read("gold", t).inputFiles()]
    assert files and all("/runs/first/" in f for f in files)
    assert set(house.published_runs().values()) == {"second"}
    assert spark.sql("SELECT * FROM gold.fact_sales").count() == 2


def test_all_views_switch_at_once_and_read_one_run(spark):
    """Between writing a run and the switch, SQL readers see only the run before; the switch is one statement."""
    house = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    house.refresh(write_feeds(FEEDS), run_id="views-a")
    files = lambda: {f.split("/runs/")[1].split("/")[0] for t in ("dim_customers", "dim_products", "fact_sales")
                     for f in spark.table(f"gold.{t}").inputFiles()}
    fewer = write_feeds(FEEDS | {"crm_sales_details": FEEDS["crm_sales_details"][:2]})
    joined = "SELECT count(1) FROM gold.fact_sales f JOIN gold.dim_customers c ON f.customer_key = c.customer_key"
    assert spark.sql(joined).first()[0] == 2
    house.publish_gold("views-b", silver_run="views-a", publish=False)
    assert spark.table("gold.published_run").first().fact_sales == "views-a"
    house.refresh(fewer, run_id="views-c")
    assert set(spark.table("gold.published_run").first()) == {"views-c"}
    assert spark.sql(joined).first()[0] == 1
    plan = spark.sql("SELECT * FROM gold.fact_sales")._jdf.queryExecution().executedPlan().toString()
    assert "views-c" in plan and "views-a" not in plan
    assert spark.sql("SELECT count(1) FROM gold.fact_sales_runs WHERE run_id = 'views-a'").first()[0] == 2


def test_a_run_without_its_customers_is_refused(spark):
    house = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    whole = FEEDS | {"crm_sales_details": FEEDS["crm_sales_details"][:2]}
    house.refresh(write_feeds(whole), run_id="gate-a")
    house.load_bronze(write_feeds(whole | {"crm_cust_info": FEEDS["crm_cust_info"][:1]}), "gate-b", publish=False)
    house.load_silver("gate-b", bronze_run="gate-b", publish=False)
    house.publish_gold("gate-b", silver_run="gate-b", publish=False)
    checks = house.publish_checked("gate-b", "bronze", "silver", "gold")
    assert [(c.check, c.fact_rows, c.violations, c.passed) for c in checks] == [
        ("fact_missing_product", 1, 0, True), ("fact_missing_customer", 1, 1, False)]
    assert set(house.published_runs().values()) == {"gate-a"}
    assert spark.sql("SELECT customer_key FROM gold.fact_sales").first()[0] == 1
    refused = house.audit().where("run_id = 'gate-b' AND status = 'refused'").collect()
    assert len(refused) == 1 and "fact_missing_customer: 1 of 1" in refused[0].message
    # Another process counts anew and finds the same.
    assert Warehouse(spark, house.root).check_keys("gate-b") == checks
    assert [c.passed for c in house.publish_checked("gate-b", "gold", most_missing=100)] == [True, True]
    assert house.published_run("gold") == "gate-b"


def test_reports_come_from_one_gold_run(spark, monkeypatch):
    house = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    house.refresh(write_feeds(FEEDS), run_id="reports-a")
    first = sorted(tuple(r) for r in house.publish_reports().collect())
    assert first == sorted(tuple(r) for r in house.publish_reports().collect()) and len(first) == 6
    total = sum(r.sales_amount for r in house.read("gold", "fact_sales").collect())
    assert dict((n, a) for n, _, a in first)["customer_lifetime_value"] == total
    load = house._load_layer

    def refresh_meanwhile(*args, **kwargs):
        monkeypatch.undo()
        house.refresh(write_feeds(FEEDS | {"crm_sales_details": FEEDS["crm_sales_details"][:2]}), run_id="reports-b")
        return load(*args, **kwargs)

    monkeypatch.setattr(house, "_load_layer", refresh_meanwhile)
    assert sorted(tuple(r) for r in house.publish_reports().collect()) == first
    assert house.published_run("gold") == "reports-b"
    assert spark.sql("SELECT sum(sales_amount) FROM reports.customer_lifetime_value").first()[0] == total


def test_a_missing_feed_is_audited_and_a_resumed_run_has_one_row_per_table(spark):
    house = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    with pytest.raises(PySparkException):
        house.load_bronze(write_feeds({t: lines for t, lines in FEEDS.items() if t != "erp_loc_a101"}), "run")
    failed = house.audit().where("status = 'failed' AND table_name = 'erp_loc_a101'").collect()
    assert len(failed) == 1 and FEED_FILES["erp_loc_a101"] in failed[0].message
    house.load_bronze(write_feeds(FEEDS), "run")
    audit = house.audit().collect()
    assert len(audit) == 7 and {a.status for a in audit} == {"ok"}


def test_marts_belong_to_their_gold_run(spark):
    house = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    house.refresh(write_feeds(FEEDS), run_id="run-a")
    first = sorted(tuple(r) for r in house.publish_marts().collect())
    total = sum(r.sales_amount for r in house.read("gold", "fact_sales").collect())
    assert first == [("sales_flat", 2, total), ("sales_summary", 2, total)]
    assert sorted(tuple(r) for r in house.publish_marts().collect()) == first
    before = house.snapshot()
    house.refresh(write_feeds(FEEDS | {"crm_sales_details": FEEDS["crm_sales_details"][:2]}), run_id="run-b")
    assert "sales_flat" not in house.snapshot().tables("gold")
    house.publish_marts()
    assert before.read("gold", "sales_flat").count() == 2
    assert house.read("gold", "sales_flat").count() == house.read("gold", "fact_sales").count() == 1


# Made-up deliveries: a customer (with one bad line), a sale to that customer, and the product of a sale stored before.
DELIVERED = {
    "source_crm/cust_info/2021-04-01/a.csv": ["3,CU3,Cy,Dahl,S,M,2021-02-01", "4,CU4"],
    "source_crm/sales_details/2021-04-02/b.csv": ["SO3,P-1,3,20210301,20210305,20210310,12,2,6"],
    "source_crm/prd_info/2021-04-03/c.csv": ["12,AB-CD-P-9,Rope,3,S,2021-01-01 00:00:00,"],
}


def test_deliveries_reach_stored_sales_once_also_after_a_stop(spark, monkeypatch):
    rows = [(name, n, line, f"2021-04-0{day} 00:00:00") for name, lines in DELIVERED.items() for day in (5, 6)
            for n, line in enumerate(["header", *lines], 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string, received_at string").selectExpr(
        "file_name", "line_no", "line", "CAST(received_at AS TIMESTAMP_NTZ) AS received_at")
    house = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    house.refresh(write_feeds(FEEDS), run_id="full")

    def keyed():
        """Order numbers with whether they have a product and a customer."""
        return sorted((r.order_number, r.product_key is not None, r.customer_key is not None)
                      for r in house.read("gold", "fact_sales").collect())

    assert keyed() == [("SO1", True, True), ("SO2", False, True)]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(house, "load_silver", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt))
        house.apply_deliveries(lines.where("file_name LIKE '%/c.csv'"), "stopped")
    assert house.published_run("bronze") == "full"
    # More files have arrived by the restart; they wait for the next run.
    assert house.apply_deliveries(lines, "stopped")
    assert keyed() == [("SO1", True, True), ("SO2", True, True)]
    assert house.apply_deliveries(lines, "rest")
    assert keyed() == [("SO1", True, True), ("SO2", True, True), ("SO3", True, True)]
    assert not house.apply_deliveries(lines) and house.published_run("gold") == "rest"
    quarantine = spark.read.parquet(house.table_data("rest", "bronze", "feed_quarantine"))
    assert [r.line for r in quarantine.collect()] == ["4,CU4"]
