"""Merges of delivered records are incremental and idempotent."""

import tempfile

import pytest

from starforge import jobs
from starforge.operators.dedup import latest_per_key
from starforge.plans import merges
from starforge.sources import deliveries
from starforge.sources.tables import read_table
from tests.conftest import data_root


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merging_the_same_records_twice_changes_nothing(spark):
    root = data_root("sf0.001")
    raw = read_table(spark, root, "crm_cust_info")
    incoming = merges.delivered_records(read_table(spark, root, "feed_lines"), "cust_info")
    once = merges.merge_latest_records(latest_per_key(raw, "cst_id", "cst_create_date"), incoming)
    twice = merges.merge_latest_records(once, incoming)
    assert rows(once) == rows(twice)
    # The incremental merge equals keeping the newest record over everything at once.
    everything = latest_per_key(raw.unionByName(incoming), "cst_id", "cst_create_date")
    assert rows(once) == rows(everything)


def test_fact_appends_each_file_once(spark):
    root = data_root("sf0.001")
    star = jobs.Star(spark, root)
    appender = merges.FactAppender(spark, tempfile.mkdtemp(prefix="fact-"))
    appender.write_initial(star.fact_sales)
    delivered = deliveries.parse_feed(deliveries.first_deliveries(read_table(spark, root, "feed_lines")),
                                      "sales_details")
    appender.append(delivered, star.dim_products, star.dim_customers)
    after_first = appender.read().count()
    appender.append(delivered, star.dim_products, star.dim_customers)
    assert appender.read().count() == after_first
    assert after_first > star.fact_sales.count()


def test_a_stop_after_the_fact_write_repeats_no_line(spark, monkeypatch):
    """Stop between the rows and their file list, let another file arrive, and run again."""
    star = jobs.Star(spark, data_root("sf0.001"))
    lines = deliveries.parse_feed(deliveries.first_deliveries(
        read_table(spark, data_root("sf0.001"), "feed_lines")), "sales_details")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())[:2]
    appender = merges.FactAppender(spark, tempfile.mkdtemp(prefix="fact-") + "/fact")
    appender.write_initial(star.fact_sales.limit(0))

    def stopped(fact, files):
        fact.write.parquet(f"{appender.path}/fact/stopped")
        raise KeyboardInterrupt

    first = lines.where(lines.file_name == names[0])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(appender, "_commit", stopped)
        appender.append(first, star.dim_products, star.dim_customers)
    assert appender.read().isEmpty()
    both = lines.where(lines.file_name.isin(names))
    for _ in range(2):
        appender.append(both, star.dim_products, star.dim_customers)
    expected = merges.FactAppender(spark, tempfile.mkdtemp(prefix="fact-") + "/fact")
    expected.append(both, star.dim_products, star.dim_customers)
    assert rows(appender.read()) == rows(expected.read()) != []


def files_by_bucket(table):
    return {bucket: sorted(table.spark.read.parquet(folder).inputFiles()) for bucket, folder in table.folders().items()}


def test_one_delivered_customer_leaves_all_other_buckets_in_place(spark):
    raw = read_table(spark, data_root("sf0.001"), "crm_cust_info")
    stored = merges.StoredCustomers(spark, tempfile.mkdtemp(prefix="wh-") + "/customers", buckets=8)
    stored.load(raw)
    before, first = files_by_bucket(stored.table), rows(stored.read())
    assert len(before) == 8
    one = spark.sql("""SELECT cst_id, 'CU-new' AS cst_key, ' Ada ' AS cst_firstname, 'Reed' AS cst_lastname, 'm' AS cst_marital_status,
                         'F' AS cst_gndr, DATE'2025-12-31' AS cst_create_date FROM {r} WHERE cst_id IS NOT NULL LIMIT 1""", r=raw)
    touched = stored.merge(one)
    after = files_by_bucket(stored.table)
    assert len(touched) == 1 and {b for b in before if before[b] != after[b]} == set(touched)
    changed = set(rows(stored.read())) - set(first)
    assert [(r[1], r[2], r[4]) for r in changed] == [("CU-new", "Ada", "Maried")] and stored.read().count() == len(first)
    # The same record again, or an older one, rewrites nothing.
    assert stored.merge(one) == stored.merge(one.selectExpr("* EXCEPT (cst_create_date)", "DATE'2001-01-01' AS cst_create_date")) == []


def test_a_delivered_version_closes_the_one_before_it_once(spark):
    raw = read_table(spark, data_root("sf0.001"), "crm_prd_info")
    stored = merges.StoredProducts(spark, tempfile.mkdtemp(prefix="wh-") + "/products", buckets=8)
    stored.load(raw)
    before = files_by_bucket(stored.table)
    key = spark.sql("SELECT min(prd_key) FROM {r} WHERE prd_start_dt IS NOT NULL", r=raw).first()[0]
    new = spark.sql(f"""SELECT 999999L AS prd_id, '{key}' AS prd_key, 'New' AS prd_nm, 5 AS prd_cost, 'R' AS prd_line,
                          TIMESTAMP_NTZ'2026-02-01 00:00:00' AS prd_start_dt, CAST(NULL AS TIMESTAMP_NTZ) AS prd_end_dt, 'f.csv' AS file_name""")
    touched = stored.merge(new)
    after = files_by_bucket(stored.table)
    assert len(touched) == 1 and {b for b in before if before[b] != after[b]} == set(touched)
    everything = merges.silver.silver_crm_prd_info(raw.unionByName(new.drop("file_name")))
    assert rows(stored.read()) == rows(everything)
    assert stored.merge(new) == [] and rows(stored.read()) == rows(everything)


def test_known_customers_keys_are_not_written_again(spark):
    path = tempfile.mkdtemp(prefix="keys-") + "/keys"
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "cst_id long")
    found = merges.persistent_surrogate_keys(ids(5, 3, None, 3), ids(4, 5, 1), path)
    assert rows(found) == [(1, 3, False), (3, 1, True), (4, 4, False), (5, 2, True)]
    second = merges.VersionedTable(spark, path).read()
    assert sorted(r.customer_id for r in second.collect()) == [1, 4]
