"""Runnable jobs: each takes a SparkSession and the folder holding the six raw
CRM/ERP tables (and ``feed_lines``) as Parquet, and returns its result DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
``starforge.plans`` and friends, which work on DataFrames.  Jobs that build a
table of the warehouse store it and return it as stored: in the warehouse in the
folder ``warehouse``, where it takes the place of the table before for all readers
(``Warehouse.read`` and, in gold, plain SQL), or else in a new scratch folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from starforge.functions.cleanse import match_key
from starforge.operators.ordinal import Numbered
from starforge.schemas import BRONZE
from starforge.plans import (approx, customers, gold, graph, layers, marts, merges, models, partitioned, quality,
                             recommendations, reports, restatement, silver, snapshots, versions)
from starforge.sources.storage import VersionedTable
from starforge.session import pin, scratch_dir
from starforge.sources import deliveries
from starforge.sources.tables import read_raw_tables, read_table


class RawTables:
    """The raw tables of a ``Star``, each read only when first used."""

    def __init__(self, star: "Star"):
        self._star = star

    def __getitem__(self, name: str) -> DataFrame:
        return self._star._get(f"raw.{name}", lambda: read_table(self._star.spark, self._star.root, name))

    def keys(self):
        return list(BRONZE)

    def items(self):
        return [(name, self[name]) for name in BRONZE]

    def values(self):
        return [self[name] for name in BRONZE]


class Star:
    """Silver tables and the star schema of one run over the raw tables in ``root``.

    Each piece is built once per instance and reused, so a job that needs both
    dimensions and the fact numbers each dimension only once.
    """

    def __init__(self, spark: SparkSession, root: str, run_ts=silver.DEFAULT_RUN_TS):
        self.spark, self.root, self.run_ts = spark, root, run_ts
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def raw(self) -> "RawTables":
        return RawTables(self)

    def silver(self, name: str) -> DataFrame:
        return self._get(f"silver.{name}", lambda: silver.TRANSFORMS[name](self.raw[name], self.run_ts))

    @property
    def dim_customers(self) -> Numbered:
        return self._get("dim_customers", lambda: gold.gold_dim_customers(
            self.silver("crm_cust_info"), self.silver("erp_cust_az12"), self.silver("erp_loc_a101")))

    @property
    def dim_products(self) -> Numbered:
        return self._get("dim_products", lambda: gold.gold_dim_products(
            self.silver("crm_prd_info"), self.silver("erp_cat_g1v2")))

    def dimensions(self) -> tuple[Numbered, Numbered]:
        """Both dimensions, numbered concurrently when neither is built yet.

        Their numbering jobs are independent and small, so running them side by
        side from two threads lets Spark schedule both at once.
        """
        if "dim_products" not in self._cache and "dim_customers" not in self._cache:
            for name in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101", "crm_prd_info", "erp_cat_g1v2"):
                self.silver(name)
            with ThreadPoolExecutor(max_workers=2) as pool:
                products = pool.submit(lambda: self.dim_products)
                customers = pool.submit(lambda: self.dim_customers)
                products.result(), customers.result()
        return self.dim_products, self.dim_customers

    @property
    def fact_sales(self) -> DataFrame:
        return self._get("fact_sales", lambda: gold.gold_fact_sales(
            self.silver("crm_sales_details"), *self.dimensions()))

    @property
    def sales_attributes(self) -> DataFrame:
        """The flat sales table without surrogate keys; neither dimension is numbered for it."""
        return self._get("sales_attributes", lambda: marts.sales_attributes(
            self.silver("crm_sales_details"),
            gold.product_rows(self.silver("crm_prd_info"), self.silver("erp_cat_g1v2")),
            gold.customer_rows(self.silver("crm_cust_info"), self.silver("erp_cust_az12"), self.silver("erp_loc_a101"))))

    @property
    def sales_flat(self) -> DataFrame:
        return self._get("sales_flat", lambda: marts.sales_flat(
            self.silver("crm_sales_details"), *self.dimensions()))


def _stored(df: DataFrame, layer: str, table: str, warehouse: str | None = None) -> DataFrame:
    """``df`` as the published version of a warehouse table, read back; without a warehouse, as a table of this call's own."""
    if warehouse is None:
        return pin(df, table)
    house, run_id = layers.Warehouse(df.sparkSession, warehouse), layers.new_run_id()
    house.write_table(run_id, layer, table, lambda: df)
    house.publish(run_id, f"{layer}.{table}")
    return house.read(layer, table)


# -- silver ------------------------------------------------------------------

def silver_crm_cust_info(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _stored(Star(spark, root).silver("crm_cust_info"), "silver", "crm_cust_info", warehouse)


def silver_crm_prd_info(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _stored(Star(spark, root).silver("crm_prd_info"), "silver", "crm_prd_info", warehouse)


def silver_crm_sales_details(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _stored(Star(spark, root).silver("crm_sales_details"), "silver", "crm_sales_details", warehouse)


def silver_erp_cust_az12(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _stored(Star(spark, root).silver("erp_cust_az12"), "silver", "erp_cust_az12", warehouse)


def silver_erp_loc_a101(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _stored(Star(spark, root).silver("erp_loc_a101"), "silver", "erp_loc_a101", warehouse)


def silver_erp_cat_g1v2(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _stored(Star(spark, root).silver("erp_cat_g1v2"), "silver", "erp_cat_g1v2", warehouse)


# -- gold --------------------------------------------------------------------

def gold_dim_customers(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _stored(Star(spark, root).dim_customers.df, "gold", "dim_customers", warehouse)


def gold_dim_products(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _stored(Star(spark, root).dim_products.df, "gold", "dim_products", warehouse)


def gold_fact_sales(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _stored(Star(spark, root).fact_sales, "gold", "fact_sales", warehouse)


def sales_flat(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _stored(Star(spark, root).sales_flat, "gold", "sales_flat", warehouse)


def sales_summary(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _stored(marts.sales_summary(Star(spark, root).sales_flat), "gold", "sales_summary", warehouse)


def sales_cube(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store who bought when as bitmaps, and from them and the flat table the totals of every level."""
    flat = _stored(Star(spark, root).sales_flat, "gold", "sales_flat", warehouse)
    months = _stored(marts.customer_months(flat), "gold", "customer_months", warehouse)
    return _stored(marts.sales_cube(flat, months), "gold", "sales_cube", warehouse)


def star_integrity(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return marts.star_integrity(star.fact_sales, star.dim_customers.df, star.dim_products.df,
                                star.silver("crm_sales_details"))


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return marts.sales_by_category(star.silver("crm_sales_details"), star.silver("crm_prd_info"),
                                   star.silver("erp_cat_g1v2"))


# -- reports -------------------------------------------------------------------

def monthly_sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_sales_by_country(Star(spark, root).sales_flat)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_lifetime_value(Star(spark, root).fact_sales)


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products_per_category(Star(spark, root).sales_flat)


def top_customers_per_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers_per_country(Star(spark, root).sales_flat)


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_totals(Star(spark, root).silver("crm_sales_details"))


def shipping_lead_times(spark: SparkSession, root: str) -> DataFrame:
    return reports.shipping_lead_times(Star(spark, root).silver("crm_sales_details"))


def category_running_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_running_totals(Star(spark, root).sales_attributes)


def yearly_category_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.yearly_category_growth(Star(spark, root).sales_attributes)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.cohort_retention(Star(spark, root).fact_sales)


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeat_purchase_rate(Star(spark, root).fact_sales)


def sales_with_version_asof(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return reports.sales_with_version_asof(star.silver("crm_sales_details"), star.silver("crm_prd_info"))


def sales_by_age_band_gender(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_age_band_gender(Star(spark, root).sales_flat)


def new_customers_per_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.new_customers_per_month(Star(spark, root).silver("crm_cust_info"))


def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_pairs(Star(spark, root).raw["crm_sales_details"])


def order_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_size_histogram(Star(spark, root).silver("crm_sales_details"))


def revenue_pareto(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_pareto(Star(spark, root).fact_sales)


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return reports.rfm_scores(Star(spark, root).fact_sales)


def inter_purchase_intervals(spark: SparkSession, root: str) -> DataFrame:
    return reports.inter_purchase_intervals(Star(spark, root).silver("crm_sales_details"))


def product_line_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_line_mix(Star(spark, root).sales_attributes)


def unit_price_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.unit_price_history(Star(spark, root).silver("crm_sales_details"))


def first_purchase_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.first_purchase_category(Star(spark, root).sales_flat)


def monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_active_customers(Star(spark, root).silver("crm_sales_details"))


def late_delivery_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_delivery_by_category(Star(spark, root).sales_attributes)


def product_margin(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_margin(Star(spark, root).sales_flat)


# -- data quality and customer history -------------------------------------------

def orphan_sales(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    products = gold.product_rows(star.silver("crm_prd_info"), star.silver("erp_cat_g1v2"))
    customers = gold.customer_rows(star.silver("crm_cust_info"), star.silver("erp_cust_az12"),
                                   star.silver("erp_loc_a101"))
    return quality.orphan_sales(star.silver("crm_sales_details"), products, customers)


def duplicate_customer_matches(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return quality.duplicate_customer_matches(star.silver("crm_cust_info"), star.silver("erp_cust_az12"),
                                              star.silver("erp_loc_a101"))


def customer_match_rates(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return quality.customer_match_rates(star.silver("crm_cust_info"), star.silver("erp_cust_az12"),
                                        star.silver("erp_loc_a101"))


def category_coverage(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return quality.category_coverage(star.silver("crm_prd_info"), star.silver("erp_cat_g1v2"))


def product_version_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.product_version_anomalies(Star(spark, root).silver("crm_prd_info"))


def sales_repair_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.sales_repair_report(Star(spark, root).raw["crm_sales_details"])


def invalid_date_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_date_report(Star(spark, root).raw["crm_sales_details"])


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_profile(Star(spark, root).raw)


def duplicate_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_sales_lines(Star(spark, root).raw["crm_sales_details"])


def latest_customer_record(spark: SparkSession, root: str) -> DataFrame:
    return customers.latest_customer_record(Star(spark, root).raw["crm_cust_info"])


def customer_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _stored(customers.customer_history(Star(spark, root).raw["crm_cust_info"]), "silver", "customer_history", warehouse)


def customer_feature_snapshots(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store customer features as of each quarter since 2019, with whether the customer ordered in the next 90 days."""
    star = Star(spark, root)
    return _stored(snapshots.customer_feature_snapshots(star.silver("crm_sales_details"), customers.customer_history(star.raw["crm_cust_info"])),
                   "gold", "customer_feature_snapshots", warehouse)


# -- delivered CSV lines -------------------------------------------------------

def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


def feed_quarantine(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _stored(deliveries.feed_quarantine(_lines(spark, root)), "bronze", "feed_quarantine", warehouse)


def _parsed(spark: SparkSession, root: str, feed: str, warehouse: str | None) -> DataFrame:
    """Typed rows of one feed; its rejected lines go to the table ``<feed>_quarantine``."""
    lines = _lines(spark, root)
    _stored(deliveries.feed_quarantine(lines).where(f"feed = '{feed}'"), "bronze", f"{feed}_quarantine", warehouse)
    return deliveries.parse_feed(lines, feed)


def parse_sales_feed(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _parsed(spark, root, "sales_details", warehouse)


def parse_customer_feed(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _parsed(spark, root, "cust_info", warehouse)


def parse_product_feed(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    return _parsed(spark, root, "prd_info", warehouse)


def feed_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.feed_file_inventory(_lines(spark, root))


# -- merges of delivered records -------------------------------------------------

def customer_upsert_merge(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Merge delivered customers into the stored silver table, which the first run builds; only touched buckets are rewritten."""
    table = merges.StoredCustomers(spark, f"{warehouse or scratch_dir(spark, 'warehouse')}/merged/crm_cust_info")
    if table.table.latest() is None:
        table.load(read_table(spark, root, "crm_cust_info"))
    table.merge(merges.delivered_records(_lines(spark, root), "cust_info"))
    return table.read()


def product_history_merge(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Merge delivered product versions into the stored silver history, which the first run builds."""
    table = merges.StoredProducts(spark, f"{warehouse or scratch_dir(spark, 'warehouse')}/merged/crm_prd_info")
    if table.table.latest() is None:
        table.load(read_table(spark, root, "crm_prd_info"))
    table.merge(deliveries.parse_feed(deliveries.first_deliveries(_lines(spark, root)), "prd_info"))
    return table.read()


def customer_change_report(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "crm_cust_info")
    before = silver.silver_crm_cust_info(raw)
    after = merges.customer_upsert_merge(raw, _lines(spark, root))
    return merges.customer_change_report(before, after)


def persistent_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "crm_cust_info")
    merged = merges.customer_upsert_merge(raw, _lines(spark, root))
    return merges.persistent_surrogate_keys(raw, merged, scratch_dir(spark, "customer-keys"))


def incremental_fact_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append delivered sales to the stored fact; rejected lines go to ``bronze.sales_details_quarantine``."""
    star = Star(spark, root)
    _stored(deliveries.feed_quarantine(_lines(spark, root)).where("feed = 'sales_details'"), "bronze",
            "sales_details_quarantine", warehouse)
    appender = merges.FactAppender(spark, scratch_dir(spark, "fact-sales"))
    appender.write_initial(star.fact_sales)
    delivered = deliveries.parse_feed(deliveries.first_deliveries(_lines(spark, root)), "sales_details")
    appender.append(delivered, star.dim_products, star.dim_customers)
    return appender.read()


# -- layer jobs over the typed tables ------------------------------------------------

def load_silver(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the silver layer from the typed tables (taken as bronze); rows per table."""
    house = layers.Warehouse(spark, scratch_dir(spark, "warehouse"))
    counts = house.load_silver(layers.new_run_id(), bronze=read_raw_tables(spark, root))
    return layers.counts_frame(spark, counts, ("table_name",))


def publish_gold(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star schema from silver built over the typed tables; rows per object."""
    house = layers.Warehouse(spark, scratch_dir(spark, "warehouse"))
    counts = house.publish_gold(layers.new_run_id(), silver_tables=silver.build_silver(read_raw_tables(spark, root)))
    return layers.counts_frame(spark, counts, ("name",))


def publish_marts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish the star schema, store its flat and summary tables with it; rows and amount of each."""
    house = layers.Warehouse(spark, warehouse or scratch_dir(spark, "warehouse"))
    house.publish_gold(layers.new_run_id(), silver_tables=silver.build_silver(read_raw_tables(spark, root)))
    return house.publish_marts()


def publish_reports(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish the star schema and store the standing sales reports from it; rows and amount of each."""
    house = layers.Warehouse(spark, warehouse or scratch_dir(spark, "warehouse"))
    house.publish_gold(layers.new_run_id(), silver_tables=silver.build_silver(read_raw_tables(spark, root)))
    return house.publish_reports()


def warehouse_delivery_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Build all layers from the typed tables, apply every delivered file to them, and summarise the sales."""
    _, now = _before_and_after_deliveries(spark, root, warehouse)
    return marts.sales_summary(_flat(now))


def revenue_restatement(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """How the delivered files change revenue reported before: new sales, and sales that moved to another group."""
    before, after = _before_and_after_deliveries(spark, root, warehouse)
    return restatement.revenue_restatement(
        _flat(before), _flat(after), restatement.delivered_sales(before, after, _lines(spark, root)))


def _before_and_after_deliveries(spark: SparkSession, root: str,
                                 warehouse: str | None) -> tuple[layers.Snapshot, layers.Snapshot]:
    house = layers.Warehouse(spark, warehouse or scratch_dir(spark, "warehouse"))
    house.rebuild({t: (lambda df=df: df) for t, df in read_raw_tables(spark, root).items()}, layers.new_run_id())
    before = house.snapshot()
    house.apply_deliveries(_lines(spark, root))
    return before, house.snapshot()


def _flat(tables: layers.Snapshot) -> DataFrame:
    return marts.flat_from_star(*[tables.read("gold", t) for t in ("fact_sales", "dim_products", "dim_customers")])


def partitioned_fact_write(spark: SparkSession, root: str) -> DataFrame:
    """Store the fact partitioned by order year and report rows per stored partition."""
    table = VersionedTable(spark, scratch_dir(spark, "fact-by-year"))
    table.write(partitioned.with_order_year(Star(spark, root).fact_sales), partition_by=["order_year"])
    return partitioned.rows_per_partition(table.read())


# -- approximate aggregates and identity clusters ------------------------------------

def approx_distinct_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers_monthly(Star(spark, root).silver("crm_sales_details"))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_value_quantiles(Star(spark, root).sales_attributes)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_products(read_table(spark, root, "crm_sales_details"))


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return graph.customer_identity_clusters(read_table(spark, root, "crm_cust_info"))


def customer_master(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return graph.customer_master(graph.customer_identity_clusters(star.raw["crm_cust_info"]),
                                 star.silver("crm_cust_info"), star.silver("crm_sales_details"))


# -- models ------------------------------------------------------------------------------

def customer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    return models.customer_segments_kmeans(Star(spark, root).fact_sales)


def gender_imputation(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Predicted genders, stored beside the dimension, with the model's held-out accuracy in a table of its own."""
    star = Star(spark, root)
    people = pin(star.silver("crm_cust_info"), "customers")
    accuracy = models.gender_model_accuracy(people)
    _stored(spark.createDataFrame([(accuracy,)], "held_out_accuracy double"), "gold", "gender_accuracy", warehouse)
    rows = gold.customer_rows(people, star.silver("erp_cust_az12"), star.silver("erp_loc_a101"))
    return _stored(models.gender_imputation(people, rows), "gold", "gender_predictions", warehouse)


def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.sales_forecast(Star(spark, root).sales_attributes)


def churn_propensity(spark: SparkSession, root: str) -> DataFrame:
    return models.churn_propensity(Star(spark, root).sales_flat)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """For each known customer who ever bought something, the ten current products most like what they buy."""
    star = Star(spark, root)
    bought = pin(recommendations.purchases(star.silver("crm_sales_details")), "purchases")
    offered = gold.product_rows(star.silver("crm_prd_info"), star.silver("erp_cat_g1v2")).selectExpr(
        f"{match_key('product_number')} AS product_number")
    return spark.sql("SELECT r.* FROM {r} r LEFT SEMI JOIN {c} c ON r.customer_id = c.cst_id",
                     r=recommendations.recommend_products(bought, offered), c=star.silver("crm_cust_info"))


# -- versions, shares and reconciliation ------------------------------------------------

def _customer_versions(star: Star, warehouse: str | None) -> DataFrame:
    return _stored(versions.customer_versions(customers.customer_history(star.raw["crm_cust_info"]), star.silver("erp_cust_az12"),
                                              star.silver("erp_loc_a101")), "gold", "customer_versions", warehouse)


def _product_versions(star: Star, warehouse: str | None) -> DataFrame:
    return _stored(versions.product_versions(star.silver("crm_prd_info"), star.silver("erp_cat_g1v2")), "gold",
                   "product_versions", warehouse)


def customer_scd2_dimension(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the customer dimension with one key per version and read it back."""
    return _customer_versions(Star(spark, root), warehouse)


def product_scd2_dimension(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the product dimension with one key per version and read it back."""
    return _product_versions(Star(spark, root), warehouse)


def fact_sales_asof_keys(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store both versioned dimensions and the fact keyed to the versions valid on each order date."""
    star = Star(spark, root)
    return _stored(versions.fact_by_version(star.silver("crm_sales_details"), _product_versions(star, warehouse),
                                            _customer_versions(star, warehouse)), "gold", "fact_by_version", warehouse)


def category_share_of_wallet(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_share_of_wallet(Star(spark, root).sales_flat)


def sales_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return reports.sales_reconciliation(star.raw["crm_sales_details"], star.silver("crm_sales_details"), star.fact_sales)


def delivery_latency_report(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.delivery_latency(_lines(spark, root))
