"""Jobs that build a table of the warehouse leave it stored, and a rerun takes its place."""

import tempfile

import pytest

from starforge import jobs
from starforge.plans.layers import Warehouse
from tests.conftest import data_root

STORED = {
    "silver_crm_prd_info": "silver/crm_prd_info",
    "silver_erp_loc_a101": "silver/erp_loc_a101",
    "gold_dim_customers": "gold/dim_customers",
    "sales_summary": "gold/sales_summary",
    "customer_history": "silver/customer_history",
    "feed_quarantine": "bronze/feed_quarantine",
    "gender_imputation": "gold/gender_predictions",
}


@pytest.mark.parametrize("name", STORED)
def test_result_is_stored_and_replaced(spark, name):
    house = tempfile.mkdtemp(prefix="wh-")
    job = getattr(jobs, name)
    rows = [job(spark, data_root("sf0.001"), house).count() for _ in range(2)]
    layer, table = STORED[name].split("/")
    stored = Warehouse(spark, house)
    audit = stored.audit().where(f"layer = '{layer}' AND table_name = '{table}'")
    runs = [r.run_id for r in audit.collect()]
    assert len(runs) == 2 and stored.snapshot().run(layer, table) in runs
    assert rows == [stored.read(layer, table).count()] * 2
    if layer == "gold":
        assert rows[0] == spark.sql(f"SELECT * FROM gold.{table}").count()


def test_rejected_lines_are_stored_while_parsing(spark):
    house, root = tempfile.mkdtemp(prefix="wh-"), data_root("sf0.01")
    jobs.parse_sales_feed(spark, root, house)
    stored = Warehouse(spark, house).read("bronze", "sales_details_quarantine")
    assert stored.count() == jobs.feed_quarantine(spark, root).where("feed = 'sales_details'").count()


def test_gender_accuracy_is_reported(spark):
    house = tempfile.mkdtemp(prefix="wh-")
    jobs.gender_imputation(spark, data_root("sf0.01"), house)
    assert Warehouse(spark, house).read("gold", "gender_accuracy").first()[0] > 0.75
