"""Every query with reference SQL, compared with DuckDB over the same tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows,
repeated keys).
"""

import pytest

from starforge import jobs
from starforge.plans import customers, gold, graph, layers, marts, merges, partitioned, quality, reports, silver, snapshots
from starforge.plans.gold import with_star
from starforge.schemas import BRONZE
from starforge.sources import deliveries
from tests.conftest import data_root
from tests.sql_compare import compare

STAR = "WITH " + silver.SILVER_SQL + "," + gold.GOLD_SQL

QUERIES = {
    "silver_crm_cust_info": (jobs.silver_crm_cust_info, silver.SILVER_CRM_CUST_INFO_SQL),
    "silver_crm_prd_info": (jobs.silver_crm_prd_info, silver.SILVER_CRM_PRD_INFO_SQL),
    "silver_crm_sales_details": (jobs.silver_crm_sales_details, silver.SILVER_CRM_SALES_DETAILS_SQL),
    "silver_erp_cust_az12": (jobs.silver_erp_cust_az12, silver.SILVER_ERP_CUST_AZ12_SQL),
    "silver_erp_loc_a101": (jobs.silver_erp_loc_a101, silver.SILVER_ERP_LOC_A101_SQL),
    "silver_erp_cat_g1v2": (jobs.silver_erp_cat_g1v2, silver.SILVER_ERP_CAT_G1V2_SQL),
    "gold_dim_customers": (jobs.gold_dim_customers, STAR + gold.DIM_CUSTOMERS_SQL),
    "gold_dim_products": (jobs.gold_dim_products, STAR + gold.DIM_PRODUCTS_SQL),
    "gold_fact_sales": (jobs.gold_fact_sales, STAR + gold.FACT_SALES_SQL),
    "sales_flat": (jobs.sales_flat, STAR + marts.SALES_FLAT_SQL),
    "sales_summary": (jobs.sales_summary, STAR + marts.SALES_SUMMARY_SQL),
    "star_integrity": (jobs.star_integrity, STAR + marts.STAR_INTEGRITY_SQL),
    "sales_by_category": (jobs.sales_by_category, STAR + marts.SALES_BY_CATEGORY_SQL),
    "monthly_sales_by_country": (jobs.monthly_sales_by_country, with_star(reports.MONTHLY_SALES_BY_COUNTRY_SQL)),
    "customer_lifetime_value": (jobs.customer_lifetime_value, with_star(reports.CUSTOMER_LIFETIME_VALUE_SQL)),
    "top_products_per_category": (jobs.top_products_per_category, with_star(reports.TOP_PRODUCTS_PER_CATEGORY_SQL)),
    "top_customers_per_country": (jobs.top_customers_per_country, with_star(reports.TOP_CUSTOMERS_PER_COUNTRY_SQL)),
    "order_totals": (jobs.order_totals, with_star(reports.ORDER_TOTALS_SQL)),
    "shipping_lead_times": (jobs.shipping_lead_times, with_star(reports.SHIPPING_LEAD_TIMES_SQL)),
    "category_running_totals": (jobs.category_running_totals, with_star(reports.CATEGORY_RUNNING_TOTALS_SQL)),
    "yearly_category_growth": (jobs.yearly_category_growth, with_star(reports.YEARLY_CATEGORY_GROWTH_SQL)),
    "cohort_retention": (jobs.cohort_retention, with_star(reports.COHORT_RETENTION_SQL)),
    "repeat_purchase_rate": (jobs.repeat_purchase_rate, with_star(reports.REPEAT_PURCHASE_RATE_SQL)),
    "sales_with_version_asof": (jobs.sales_with_version_asof, with_star(reports.SALES_WITH_VERSION_ASOF_SQL)),
    "sales_by_age_band_gender": (jobs.sales_by_age_band_gender, with_star(reports.SALES_BY_AGE_BAND_GENDER_SQL)),
    "new_customers_per_month": (jobs.new_customers_per_month, with_star(reports.NEW_CUSTOMERS_PER_MONTH_SQL)),
    "product_pairs": (jobs.product_pairs, with_star(reports.PRODUCT_PAIRS_SQL)),
    "order_size_histogram": (jobs.order_size_histogram, with_star(reports.ORDER_SIZE_HISTOGRAM_SQL)),
    "revenue_pareto": (jobs.revenue_pareto, with_star(reports.REVENUE_PARETO_SQL)),
    "rfm_scores": (jobs.rfm_scores, with_star(reports.RFM_SCORES_SQL)),
    "inter_purchase_intervals": (jobs.inter_purchase_intervals, with_star(reports.INTER_PURCHASE_INTERVALS_SQL)),
    "product_line_mix": (jobs.product_line_mix, with_star(reports.PRODUCT_LINE_MIX_SQL)),
    "unit_price_history": (jobs.unit_price_history, with_star(reports.UNIT_PRICE_HISTORY_SQL)),
    "first_purchase_category": (jobs.first_purchase_category, with_star(reports.FIRST_PURCHASE_CATEGORY_SQL)),
    "monthly_active_customers": (jobs.monthly_active_customers, with_star(reports.MONTHLY_ACTIVE_CUSTOMERS_SQL)),
    "late_delivery_by_category": (jobs.late_delivery_by_category, with_star(reports.LATE_DELIVERY_BY_CATEGORY_SQL)),
    "product_margin": (jobs.product_margin, with_star(reports.PRODUCT_MARGIN_SQL)),
    "orphan_sales": (jobs.orphan_sales, with_star(quality.ORPHAN_SALES_SQL)),
    "duplicate_customer_matches": (jobs.duplicate_customer_matches, with_star(quality.DUPLICATE_CUSTOMER_MATCHES_SQL)),
    "customer_match_rates": (jobs.customer_match_rates, with_star(quality.CUSTOMER_MATCH_RATES_SQL)),
    "category_coverage": (jobs.category_coverage, with_star(quality.CATEGORY_COVERAGE_SQL)),
    "product_version_anomalies": (jobs.product_version_anomalies, with_star(quality.PRODUCT_VERSION_ANOMALIES_SQL)),
    "sales_repair_report": (jobs.sales_repair_report, with_star(quality.SALES_REPAIR_REPORT_SQL)),
    "invalid_date_report": (jobs.invalid_date_report, with_star(quality.INVALID_DATE_REPORT_SQL)),
    "column_profile": (jobs.column_profile, with_star(quality.column_profile_sql(BRONZE))),
    "duplicate_sales_lines": (jobs.duplicate_sales_lines, with_star(quality.DUPLICATE_SALES_LINES_SQL)),
    "latest_customer_record": (jobs.latest_customer_record, with_star(customers.LATEST_CUSTOMER_RECORD_SQL)),
    "customer_history": (jobs.customer_history, with_star(customers.CUSTOMER_HISTORY_SQL)),
    "customer_feature_snapshots": (jobs.customer_feature_snapshots, with_star(snapshots.customer_feature_snapshots_sql())),
    "feed_quarantine": (jobs.feed_quarantine, deliveries.FEED_QUARANTINE_SQL),
    "parse_sales_feed": (jobs.parse_sales_feed, deliveries.parse_feed_sql('sales_details')),
    "parse_customer_feed": (jobs.parse_customer_feed, deliveries.parse_feed_sql('cust_info')),
    "parse_product_feed": (jobs.parse_product_feed, deliveries.parse_feed_sql('prd_info')),
    "feed_file_inventory": (jobs.feed_file_inventory, deliveries.FEED_FILE_INVENTORY_SQL),
    "customer_upsert_merge": (jobs.customer_upsert_merge, merges.CUSTOMER_UPSERT_MERGE_SQL),
    "product_history_merge": (jobs.product_history_merge, merges.PRODUCT_HISTORY_MERGE_SQL),
    "sales_cube": (jobs.sales_cube, with_star(marts.SALES_CUBE_SQL)),
    "publish_reports": (jobs.publish_reports, with_star(reports.PUBLISH_REPORTS_SQL)),
    "customer_change_report": (jobs.customer_change_report, merges.CUSTOMER_CHANGE_REPORT_SQL),
    "persistent_surrogate_keys": (jobs.persistent_surrogate_keys, merges.PERSISTENT_SURROGATE_KEYS_SQL),
    "incremental_fact_refresh": (jobs.incremental_fact_refresh, merges.incremental_fact_refresh_sql()),
    "load_silver": (jobs.load_silver, with_star(layers.LOAD_SILVER_SQL)),
    "publish_gold": (jobs.publish_gold, with_star(layers.PUBLISH_GOLD_SQL)),
    "publish_marts": (jobs.publish_marts, with_star(marts.PUBLISH_MARTS_SQL)),
    "customer_master": (jobs.customer_master, with_star(graph.CUSTOMER_MASTER_SQL)),
    "warehouse_delivery_refresh": (jobs.warehouse_delivery_refresh, merges.WAREHOUSE_DELIVERY_REFRESH_SQL),
    "partitioned_fact_write": (jobs.partitioned_fact_write, with_star(partitioned.PARTITIONED_FACT_WRITE_SQL)),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = QUERIES[name]
    root = data_root(scale)
    assert compare(job(spark, root), root, sql) == []
