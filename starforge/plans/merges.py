"""Incremental changes from delivered files: customer upserts, product history, change
reports, persistent surrogate keys and appends to the stored sales fact.

Deliveries are applied once per file name (the earliest delivery wins; a
redelivered file adds nothing), and every merge touches only the keys that
arrive: records of other customers or products pass through untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.dedup import latest_per_key
from starforge.operators.ordinal import Numbered, number_rows
from starforge.plans import silver
from starforge.plans.gold import FACT_SELECT, GOLD_SQL, match_sales_to_dimensions
from starforge.plans.marts import SALES_SUMMARY_SQL
from starforge.schemas import BRONZE, SILVER
from starforge.session import pin
from starforge.sources import deliveries
from starforge.sources.buckets import BUCKETS, BucketedTable
from starforge.sources.storage import VersionedTable, committed_folders


def _sql(df: DataFrame, text: str, **frames: DataFrame) -> DataFrame:
    return df.sparkSession.sql(text, **frames)


def delivered_records(lines: DataFrame, feed: str) -> DataFrame:
    """Accepted lines of the earliest delivery of each file of ``feed``, as raw table rows."""
    table = f"crm_{feed}"
    parsed = deliveries.parse_feed(deliveries.first_deliveries(lines), feed)
    return parsed.select(*BRONZE[table].names)


def merge_latest_records(state: DataFrame, incoming: DataFrame, key: str = "cst_id",
                         date_col: str = "cst_create_date") -> DataFrame:
    """The newest record per key after ``incoming`` arrives, recomputing only arriving keys.

    Keeping the newest record is associative, so the state's winner competes
    only with the arriving records of the same key; other keys pass through.
    Applying the same records twice gives the same state.
    """
    cols = ", ".join(state.columns)
    untouched = _sql(state, f"""
        SELECT s.* FROM {{state}} s LEFT ANTI JOIN
          (SELECT DISTINCT {key} FROM {{incoming}} WHERE {key} IS NOT NULL) i ON s.{key} = i.{key}""",
                     state=state, incoming=incoming)
    contested = _sql(state, f"""
        SELECT {cols} FROM {{state}} s LEFT SEMI JOIN
          (SELECT DISTINCT {key} FROM {{incoming}} WHERE {key} IS NOT NULL) i ON s.{key} = i.{key}
        UNION ALL SELECT {cols} FROM {{incoming}}""", state=state, incoming=incoming)
    return untouched.unionByName(latest_per_key(contested, key, date_col))


def cleaned_customers(latest: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Silver customer rows from newest raw records (names trimmed, codes decoded, stamped)."""
    return _sql(latest, f"SELECT {silver.clean_customer_sql()}, {silver.stamp(run_ts)} AS dwh_create_date "
                        "FROM {latest}", latest=latest)


def customer_upsert_merge(raw_customers: DataFrame, lines: DataFrame,
                          run_ts: dt.datetime = silver.DEFAULT_RUN_TS) -> DataFrame:
    """The silver customer table after merging delivered customer records, computed without a stored table."""
    state = latest_per_key(raw_customers, "cst_id", "cst_create_date")
    merged = merge_latest_records(state, delivered_records(lines, "cust_info"))
    return cleaned_customers(merged, run_ts)


def _with_record(rows: DataFrame, table: str) -> DataFrame:
    """Raw rows with all their columns once more as the struct ``record``."""
    return rows.selectExpr("*", f"struct({', '.join(BRONZE[table].names)}) AS record")


class StoredCustomers:
    """The silver customer table in hash buckets, kept up to date by merges.

    Beside its cleaned columns each row keeps the raw record it comes from, as
    ties between records of one day are broken on raw values.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.table = BucketedTable(spark, path, "cst_id", buckets)

    def _clean(self, latest: DataFrame, run_ts: dt.datetime) -> DataFrame:
        return _sql(latest, f"SELECT {silver.clean_customer_sql()}, {silver.stamp(run_ts)} AS dwh_create_date, record FROM {{r}}",
                    r=_with_record(latest, "crm_cust_info"))

    def load(self, raw_customers: DataFrame, run_ts: dt.datetime = silver.DEFAULT_RUN_TS) -> None:
        self.table.write(self._clean(latest_per_key(raw_customers, "cst_id", "cst_create_date"), run_ts))

    def merge(self, records: DataFrame, run_ts: dt.datetime = silver.DEFAULT_RUN_TS) -> list[int]:
        """Let delivered raw records compete with the stored ones of their customers; returns the buckets rewritten.

        Only records that win count as a change, so merging them again rewrites nothing.
        """
        records = records.where("cst_id IS NOT NULL")
        stored = self.table.read()
        newest = latest_per_key(records.select(*BRONZE["crm_cust_info"].names), "cst_id", "cst_create_date")
        both = _sql(newest, """SELECT record.* FROM {s} s LEFT SEMI JOIN {n} n ON s.cst_id = n.cst_id UNION ALL SELECT * FROM {n}""",
                    s=stored.select("cst_id", "record"), n=newest)
        winners = latest_per_key(both, "cst_id", "cst_create_date")
        same = " AND ".join(f"w.{c} <=> s.record.{c}" for c in BRONZE["crm_cust_info"].names)
        changed = _sql(winners, f"SELECT w.* FROM {{w}} w LEFT ANTI JOIN {{s}} s ON w.cst_id = s.cst_id AND {same}",
                       w=winners, s=stored.select("cst_id", "record"))
        return self.table.merge(changed, lambda old, new: _sql(
            old, "SELECT o.* FROM {o} o LEFT ANTI JOIN {n} n ON o.cst_id = n.cst_id", o=old, n=new).unionByName(
            self._clean(new, run_ts)))

    def read(self) -> DataFrame:
        return self.table.read().select(*SILVER["crm_cust_info"].names)


class StoredProducts:
    """The silver product history in hash buckets of the raw product key, kept up to date by merges.

    Each row keeps its raw record and the delivered file that it came in, null for
    the first load.  A product's new versions of a file are merged at once, so a
    file with rows in a bucket was applied there and adds nothing again.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.table = BucketedTable(spark, path, "product", buckets)

    def _clean(self, rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
        """Silver rows of all versions of some products, with the raw key, record and file of each."""
        window = f"OVER (PARTITION BY prd_key ORDER BY {', '.join(silver.PRODUCT_VERSION_ORDER)})"
        return _sql(rows, f"""SELECT {silver.clean_product_sql()}, {silver.stamp(run_ts)} AS dwh_create_date,
                                record.prd_key AS product, record, file_name
                              FROM (SELECT *, lead(prd_start_dt) {window} AS next_start FROM {{r}})""",
                    r=_with_record(rows, "crm_prd_info"))

    def load(self, raw_products: DataFrame, run_ts: dt.datetime = silver.DEFAULT_RUN_TS) -> None:
        self.table.write(self._clean(raw_products.selectExpr("*", "CAST(NULL AS STRING) AS file_name"), run_ts))

    def merge(self, records: DataFrame, run_ts: dt.datetime = silver.DEFAULT_RUN_TS) -> list[int]:
        """Add delivered versions (raw columns and ``file_name``) and close those they follow; returns the buckets rewritten."""
        names = [*BRONZE["crm_prd_info"].names, "file_name"]
        applied = self.table.read().where("file_name IS NOT NULL").select("file_name", "product").distinct()
        new = _sql(records, "SELECT r.* FROM {r} r LEFT ANTI JOIN {a} a ON r.file_name = a.file_name AND r.prd_key <=> a.product",
                   r=records.select(*names), a=applied).selectExpr("*", "prd_key AS product")

        def combine(old: DataFrame, new: DataFrame) -> DataFrame:
            touched = new.select("product").distinct()
            kept = _sql(old, "SELECT o.* FROM {o} o LEFT ANTI JOIN {t} t ON o.product <=> t.product", o=old, t=touched)
            again = _sql(old, "SELECT o.record.*, o.file_name FROM {o} o LEFT SEMI JOIN {t} t ON o.product <=> t.product",
                         o=old, t=touched).unionByName(new.select(*names))
            return kept.unionByName(self._clean(again, run_ts))

        return self.table.merge(new, combine)

    def read(self) -> DataFrame:
        return self.table.read().select(*SILVER["crm_prd_info"].names)


CHANGE_COLUMNS = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
                  "cst_create_date"]


def customer_change_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers added or changed between two silver customer tables, with the changed columns."""
    diffs = ", ".join(f"CASE WHEN NOT (a.{c} <=> b.{c}) THEN '{c}' END" for c in CHANGE_COLUMNS)
    return _sql(after, f"""
        SELECT cst_id, change, changed_columns FROM (
          SELECT a.cst_id, CASE WHEN b.cst_id IS NULL THEN 'added' ELSE 'changed' END AS change,
            CASE WHEN b.cst_id IS NULL THEN CAST(array() AS ARRAY<STRING>)
                 ELSE array_compact(array({diffs})) END AS changed_columns
          FROM {{after}} a LEFT JOIN {{before}} b ON a.cst_id = b.cst_id)
        WHERE change = 'added' OR size(changed_columns) > 0""", after=after, before=before)


def assign_persistent_keys(key_map: DataFrame | None, ids: DataFrame, first_run: bool) -> DataFrame:
    """Keys for those of ``ids`` (column ``customer_id``) that the key map lacks: the next numbers in ascending id order.

    New ids are numbered with the distributed numbering operator and offset by
    the largest key in use, so no task ever holds all ids.
    """
    new_ids = ids if key_map is None else _sql(ids, """
        SELECT DISTINCT i.customer_id FROM {ids} i LEFT ANTI JOIN {key_map} k
        ON i.customer_id = k.customer_id""", ids=ids, key_map=key_map)
    new_ids = _sql(new_ids, "SELECT DISTINCT customer_id FROM {i} WHERE customer_id IS NOT NULL", i=new_ids)
    numbered = number_rows(new_ids, "_n", ["customer_id"])
    offset = 0
    if key_map is not None:
        offset = _sql(key_map, "SELECT coalesce(max(customer_key), 0) FROM {k}", k=key_map).collect()[0][0]
    return _sql(numbered.df, f"""SELECT customer_id, _n + {int(offset)} AS customer_key,
                                   {str(first_run).lower()} AS first_run FROM {{n}}""", n=numbered.df)


def persistent_surrogate_keys(raw_customers: DataFrame, merged_customers: DataFrame, store_path: str) -> DataFrame:
    """Keys of a first load over the raw customers and a second over the merged customers.

    The key map is a versioned table to which each load adds only its new keys.
    """
    store = VersionedTable(raw_customers.sparkSession, store_path)
    first = _sql(raw_customers, "SELECT cst_id AS customer_id FROM {r}", r=raw_customers)
    store.write(assign_persistent_keys(store.read_all(), first, first_run=True))
    second = _sql(merged_customers, "SELECT cst_id AS customer_id FROM {m}", m=merged_customers)
    store.write(assign_persistent_keys(store.read_all(), second, first_run=False))
    return store.read_all()


class FactAppender:
    """Appends delivered sales lines to a stored sales fact, exactly once per delivered file.

    A batch is a folder of fact rows and a list of the files they came from,
    written in that order.  Only batches whose list is complete are read or count
    as applied, so a run that stops in between leaves nothing behind that readers
    see, and the next run applies the same files again, with any new ones.
    """

    def __init__(self, spark, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _committed(self, kind: str) -> list[str]:
        """Folders of one kind (``fact`` or ``files``) of all complete batches."""
        batches = committed_folders(self.spark, f"{self.path}/files")
        return [f"{self.path}/{kind}/{b}" for b in batches]

    def _commit(self, fact: DataFrame, files: DataFrame) -> None:
        batch = uuid.uuid4().hex
        fact.write.parquet(f"{self.path}/fact/{batch}")
        files.write.parquet(f"{self.path}/files/{batch}")

    def write_initial(self, fact: DataFrame) -> None:
        self._commit(fact, self.spark.createDataFrame([], "file_name string"))

    def append(self, delivered_sales: DataFrame, dim_products: Numbered, dim_customers: Numbered,
               run_ts: dt.datetime = silver.DEFAULT_RUN_TS) -> None:
        """Apply the delivered lines (with ``file_name``) of files not applied before."""
        done = self._committed("files")
        new = delivered_sales
        if done:
            applied = self.spark.read.schema("file_name string").parquet(*done)
            new = _sql(new, "SELECT d.* FROM {d} d LEFT ANTI JOIN {a} a ON d.file_name = a.file_name", d=new, a=applied)
        files = pin(_sql(new, "SELECT DISTINCT file_name FROM {n}", n=new), "delivered-files")
        if files.isEmpty():
            return
        # Only files on the list, whatever else arrives meanwhile.
        lines = _sql(new, "SELECT n.* FROM {n} n LEFT SEMI JOIN {f} f ON n.file_name = f.file_name", n=new, f=files)
        cleaned = silver.silver_crm_sales_details(lines.select(*BRONZE["crm_sales_details"].names), run_ts)
        self._commit(match_sales_to_dimensions(cleaned, dim_products, dim_customers, FACT_SELECT), files)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(*self._committed("fact"))


# Reference SQL (DuckDB) of the merges, over the raw tables and ``feed_lines``.
def _merged(feed: str, table: str, merged: str) -> str:
    cols = ", ".join(BRONZE[table].names)
    return (deliveries.delivered_sql(feed, f"delivered_{feed}") +
            f", {merged} AS (SELECT {cols} FROM {table} UNION ALL SELECT {cols} FROM delivered_{feed})")


CUSTOMER_UPSERT_MERGE_SQL = ("WITH " + _merged("cust_info", "crm_cust_info", "merged_cust") + ", "
                             + silver.silver_cte("crm_cust_info", "merged_cust") + " SELECT * FROM s_cust")

PRODUCT_HISTORY_MERGE_SQL = ("WITH " + _merged("prd_info", "crm_prd_info", "merged_prd") + ", "
                             + silver.silver_cte("crm_prd_info", "merged_prd") + " SELECT * FROM s_prd")

CUSTOMER_CHANGE_REPORT_SQL = (
    "WITH " + _merged("cust_info", "crm_cust_info", "merged_cust") + ", "
    + silver.silver_cte("crm_cust_info") + ", "
    + silver.silver_cte("crm_cust_info", "merged_cust", "s_cust_after") + """
SELECT cst_id, change, changed_columns FROM (
  SELECT a.cst_id, CASE WHEN b.cst_id IS NULL THEN 'added' ELSE 'changed' END AS change,
    CASE WHEN b.cst_id IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([
      CASE WHEN a.cst_key IS DISTINCT FROM b.cst_key THEN 'cst_key' END,
      CASE WHEN a.cst_firstname IS DISTINCT FROM b.cst_firstname THEN 'cst_firstname' END,
      CASE WHEN a.cst_lastname IS DISTINCT FROM b.cst_lastname THEN 'cst_lastname' END,
      CASE WHEN a.cst_marital_status IS DISTINCT FROM b.cst_marital_status THEN 'cst_marital_status' END,
      CASE WHEN a.cst_gndr IS DISTINCT FROM b.cst_gndr THEN 'cst_gndr' END,
      CASE WHEN a.cst_create_date IS DISTINCT FROM b.cst_create_date THEN 'cst_create_date' END
    ], lambda x: x IS NOT NULL) END AS changed_columns
  FROM s_cust_after a LEFT JOIN s_cust b ON a.cst_id = b.cst_id)
WHERE change = 'added' OR len(changed_columns) > 0
""")

PERSISTENT_SURROGATE_KEYS_SQL = (
    "WITH " + _merged("cust_info", "crm_cust_info", "merged_cust") + ", "
    + silver.silver_cte("crm_cust_info", "merged_cust", "s_cust_after") + """,
run1 AS (SELECT cst_id AS customer_id, row_number() OVER (ORDER BY cst_id) AS customer_key
         FROM (SELECT DISTINCT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL)),
run2 AS (SELECT DISTINCT cst_id FROM s_cust_after WHERE cst_id NOT IN (SELECT customer_id FROM run1))
SELECT customer_id, customer_key, true AS first_run FROM run1
UNION ALL
SELECT cst_id, (SELECT coalesce(max(customer_key), 0) FROM run1) + row_number() OVER (ORDER BY cst_id), false
FROM run2
""")


def incremental_fact_refresh_sql() -> str:
    return ("WITH " + _merged("sales_details", "crm_sales_details", "merged_sales") + ", "
            + silver.silver_sql_over(crm_sales_details="merged_sales") + "," + GOLD_SQL
            + " SELECT * FROM fact_sales")


def refreshed_summary_sql(sales: str = "merged_sales_details") -> str:
    """Reference SQL of the sales summary after all deliveries, over the raw sales ``sales``."""
    return (
        "WITH " + _merged("cust_info", "crm_cust_info", "merged_cust_info") + "".join(
            ", " + deliveries.accepted_sql(feed, f"delivered_{feed}")
            + f", merged_{feed} AS (SELECT * FROM crm_{feed} UNION ALL SELECT * FROM delivered_{feed})"
            for feed in ("prd_info", "sales_details"))
        + ", " + silver.silver_sql_over(crm_cust_info="merged_cust_info", crm_prd_info="merged_prd_info", crm_sales_details=sales)
        + "," + GOLD_SQL + SALES_SUMMARY_SQL)


WAREHOUSE_DELIVERY_REFRESH_SQL = refreshed_summary_sql()
