"""Physical plans have the intended shape: no Python in the hot path, no needless shuffles."""

import contextlib
import io

import pytest

from starforge import jobs
from starforge.plans import marts
from starforge.sources import deliveries
from starforge.sources.tables import read_table
from tests.conftest import data_root

# What jobs that store their result write: the plan before it is stored.
WRITTEN = {
    "silver_crm_sales_details": lambda star: star.silver("crm_sales_details"),
    "silver_crm_cust_info": lambda star: star.silver("crm_cust_info"),
    "gold_fact_sales": lambda star: star.fact_sales,
    "sales_flat": lambda star: star.sales_flat,
    "sales_summary": lambda star: marts.sales_summary(star.sales_flat),
    "feed_quarantine": lambda star: deliveries.feed_quarantine(read_table(star.spark, star.root, "feed_lines")),
}


def planned(spark, name):
    root = data_root("sf0.001")
    return WRITTEN[name](jobs.Star(spark, root)) if name in WRITTEN else getattr(jobs, name)(spark, root)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", [
    "silver_crm_sales_details", "silver_crm_cust_info", "gold_fact_sales", "sales_flat", "sales_summary",
    "order_totals", "sales_with_version_asof", "feed_quarantine", "parse_sales_feed", "customer_upsert_merge",
    "column_profile", "product_pairs", "monthly_sales_by_country",
])
def test_no_python_in_plans(spark, name):
    text = plan_text(planned(spark, name))
    assert not any(op in text for op in PYTHON_OPERATORS), name


def test_sales_cleansing_does_not_shuffle(spark):
    assert "Exchange" not in plan_text(planned(spark, "silver_crm_sales_details"))


def test_dimension_numbering_avoids_single_partition(spark):
    star = jobs.Star(spark, data_root("sf0.001"))
    for dimension in (star.dim_customers, star.dim_products):
        assert "SinglePartition" not in plan_text(dimension.df)


@pytest.mark.parametrize("name", ["category_running_totals", "yearly_category_growth", "product_line_mix",
                                  "late_delivery_by_category", "approx_order_value_quantiles", "sales_forecast"])
def test_reports_without_keys_number_no_dimension(spark, name, monkeypatch):
    monkeypatch.setattr(jobs.Star, "dimensions", lambda self: pytest.fail("numbered a dimension"))
    planned(spark, name)


def test_versions_are_matched_without_sorting_sales(spark):
    text = plan_text(planned(spark, "sales_with_version_asof"))
    assert "row_number" not in text and "SortMergeJoin" not in text


def test_fact_lookups_are_broadcast_and_scan_is_pruned(spark):
    text = plan_text(planned(spark, "gold_fact_sales"))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text
    flagship = plan_text(jobs.sales_by_category(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<sls_prd_key:string,sls_sales:int,sls_quantity:int,sls_price:int>" in flagship
