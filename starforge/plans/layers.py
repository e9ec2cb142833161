"""Layer jobs of the warehouse: CSV feeds to bronze, bronze to silver, silver to gold.

Storage layout below a warehouse root:

* ``runs/<run_id>/<layer>/<table>/attempt=<id>/`` - each run's tables, written
  apart and once: a table's data is its committed attempt;
* ``current/`` - a versioned pointer with one row per layer, naming the run whose
  tables readers see, and one per table that a job stored by itself since
  (``<layer>.<table>``); all layers of a run are published by committing one new
  version, so readers switch from one complete run to the next.  A ``Snapshot``
  reads the pointer once and never mixes runs.  SQL users find the same tables in
  the catalog, see ``publish_views``;
* ``audit/`` - one appended row per table load and per layer.

Rows are counted while they are written (a Spark ``Observation`` on the write
itself), not by a second scan.  A failed table load is audited with its error
and then raised; the previous published run stays readable.  Rerunning with the
same ``run_id`` resumes: tables already committed in that run are kept.  Tables
that do not need each other load side by side, each in its own scheduler pool.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starforge.plans import gold, marts, reports, silver
from starforge.schemas import AUDIT, BRONZE, BRONZE_TABLES, FEED_FILES, GOLD, GOLD_OBJECTS, SILVER
from starforge.sources import deliveries
from starforge.sources.csv_feeds import read_feed
from starforge.sources.storage import VersionedTable, committed_attempt, write_once

LAYERS = ("bronze", "silver", "gold")
MARTS = ("sales_flat", "sales_summary")
# Layers that SQL users read through catalog views.
SHOWN = ("gold", "reports")
# What is counted of a sales fact while it is written, beside its rows.
FACT_MEASURES = {"fact_missing_product": "count_if(product_key IS NULL)",
                 "fact_missing_customer": "count_if(customer_key IS NULL)"}


@dataclass(frozen=True)
class KeyCheck:
    """How many rows of a run's sales fact lack one of their dimension keys, and whether that is tolerable."""

    check: str
    fact_rows: int
    violations: int
    passed: bool


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._audit_lock = threading.Lock()
        self._measured: dict[str, dict[str, int]] = {}

    # -- paths and publishing --------------------------------------------------

    def table_path(self, run_id: str, layer: str, table: str) -> str:
        return f"{self.root}/runs/{run_id}/{layer}/{table}"

    def published_runs(self) -> dict[str, str]:
        """The published run of each layer that has one, and of each table that was published alone since."""
        pointer = VersionedTable(self.spark, f"{self.root}/current").read()
        return {} if pointer is None else {r.layer: r.run_id for r in pointer.collect()}

    def published_run(self, layer: str) -> str | None:
        return self.published_runs().get(layer)

    def publish(self, run_id: str, *layers: str) -> None:
        """Show readers the tables of ``run_id`` in these layers (or single tables, ``<layer>.<table>``), all at once."""
        runs = {k: run for k, run in self.published_runs().items() if k.split(".")[0] not in layers} | dict.fromkeys(layers, run_id)
        VersionedTable(self.spark, f"{self.root}/current").write(
            self.spark.createDataFrame(sorted(runs.items()), "layer string, run_id string").coalesce(1))
        self.publish_views(tuple(layer for layer in SHOWN if any(name.split(".")[0] == layer for name in layers)))

    def check_keys(self, run_id: str, most_missing: float = 5) -> list[KeyCheck]:
        """Whether at most ``most_missing`` percent of a run's fact rows lack their product, and their customer.

        The figures were counted while the fact was written; for a fact written
        by another process they are counted now.
        """
        found = self._measured.get(run_id) or self.spark.read.parquet(self.table_data(run_id, "gold", "fact_sales")).selectExpr(
            "count(1) AS rows", *[f"{e} AS {name}" for name, e in FACT_MEASURES.items()]).first().asDict()
        return [KeyCheck(name, found["rows"], found[name], 100 * found[name] <= most_missing * found["rows"])
                for name in FACT_MEASURES]

    def publish_checked(self, run_id: str, *layers: str, most_missing: float = 5) -> list[KeyCheck]:
        """Publish a run only if its sales find their dimension rows; otherwise the audit says why it was refused.

        Readers of a refused run's layers keep seeing the run before it.
        """
        started, checks = time.monotonic(), self.check_keys(run_id, most_missing)
        refused = [f"{c.check}: {c.violations} of {c.fact_rows} rows, over {most_missing} percent" for c in checks if not c.passed]
        if refused:
            self._record([(run_id, "gold", None, None, time.monotonic() - started, "refused", None, None, "; ".join(refused))])
        else:
            self.publish(run_id, *layers)
        return checks

    def snapshot(self) -> Snapshot:
        """The warehouse as published now, whatever is loaded later."""
        return Snapshot(self, self.published_runs())

    def table_data(self, run_id: str, layer: str, table: str) -> str:
        """The committed data folder of one table of a run."""
        found = committed_attempt(self.spark, self.table_path(run_id, layer, table))
        if found is None:
            raise FileNotFoundError(f"{layer}.{table} of run {run_id} is not complete")
        return found

    def read(self, layer: str, table: str) -> DataFrame:
        """A table of the published run of ``layer``; take a ``snapshot`` to read several that belong together."""
        return self.snapshot().read(layer, table)

    def create_empty(self, run_id: str = "empty") -> None:
        """Create every table of every layer empty, with its declared schema, and publish them.

        A new warehouse is then readable (with no rows) before its first load;
        creating again only adds a new run, never touching earlier ones.
        """
        schemas = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}
        for layer in LAYERS:
            for table, schema in schemas[layer].items():
                write_once(self.spark.createDataFrame([], schema), self.table_path(run_id, layer, table))
        self.publish(run_id, *LAYERS)

    def register_views(self, layers: tuple[str, ...] = LAYERS) -> list[str]:
        """Session views over the published tables, named ``<layer>_<table>``; returns the names.

        A view points at one run's files, so re-registering after a refresh
        switches readers to the new run atomically per view.
        """
        names, now = [], self.snapshot()
        for layer in layers:
            for table in now.tables(layer):
                now.read(layer, table).createOrReplaceTempView(f"{layer}_{table}")
                names.append(f"{layer}_{table}")
        return names

    def publish_views(self, layers: tuple[str, ...] = ("gold",)) -> list[str]:
        """Catalog views named ``<layer>.<table>`` over the published tables, for any SQL user of the catalog.

        Each run is a partition of the catalog table ``<layer>.<table>_runs``, and
        a view shows the run that ``<layer>.published_run`` names for it.  Replacing that
        one view switches all others at once.  Spark looks it up once for a query,
        so no query reads two runs, and it prunes the other runs' partitions.  Earlier
        runs stay readable in the ``_runs`` tables.
        """
        names, now, sql = [], self.snapshot(), self.spark.sql
        for layer in layers:
            tables = now.tables(layer)
            sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
            for table in tables:
                run_id, data, runs = now.run(layer, table), now.path(layer, table), f"`{layer}`.`{table}_runs`"
                columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(data).schema)
                sql(f"""CREATE TABLE IF NOT EXISTS {runs} ({columns}, run_id STRING) USING parquet
                        PARTITIONED BY (run_id) LOCATION '{self.root}/runs'""")
                sql(f"ALTER TABLE {runs} ADD IF NOT EXISTS PARTITION (run_id = '{run_id}') LOCATION '{data}'")
                sql(f"ALTER TABLE {runs} PARTITION (run_id = '{run_id}') SET LOCATION '{data}'")
            for table in set(MARTS) - set(tables) if layer == "gold" else ():
                sql(f"DROP VIEW IF EXISTS `{layer}`.`{table}`")
            shown = ", ".join(f"'{now.run(layer, table)}' AS `{table}`" for table in tables)
            sql(f"CREATE OR REPLACE VIEW `{layer}`.published_run AS SELECT {shown}")
            for table in tables:
                sql(f"""CREATE VIEW IF NOT EXISTS `{layer}`.`{table}` AS SELECT * EXCEPT (run_id) FROM `{layer}`.`{table}_runs`
                        WHERE run_id = (SELECT `{table}` FROM `{layer}`.published_run)""")
                names.append(f"{layer}.{table}")
        return names

    # -- audit -------------------------------------------------------------------

    def audit(self) -> DataFrame:
        """The latest record of each table and layer of each run."""
        return self.spark.sql(
            f"""SELECT latest.* FROM (SELECT max_by(struct({', '.join(AUDIT.names)}), recorded_at) AS latest FROM {{a}}
                                      GROUP BY run_id, layer, table_name)""",
            a=self.spark.read.parquet(f"{self.root}/audit"))

    def _record(self, rows: list[tuple]) -> None:
        # One writer at a time: Spark's appending jobs share a temporary folder in the table.
        with self._audit_lock:
            self.spark.createDataFrame(rows, AUDIT).selectExpr("*", "current_timestamp() AS recorded_at").coalesce(
                1).write.mode("append").parquet(f"{self.root}/audit")

    # -- loading -------------------------------------------------------------------

    def write_table(self, run_id: str, layer: str, table: str, build: Callable[[], DataFrame]) -> int:
        """Build and write one table of a run, count its rows during the write, audit it; returns the count.

        A table that the run already has is not built again.
        """
        path = self.table_path(run_id, layer, table)
        started = time.monotonic()
        try:
            existing = committed_attempt(self.spark, path)
            if existing:
                rows = self.spark.read.parquet(existing).count()
            else:
                obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:8]}")
                measures = FACT_MEASURES if (layer, table) == ("gold", "fact_sales") else {}
                write_once(build().observe(obs, F.count(F.lit(1)).alias("rows"), *[F.expr(e).alias(n) for n, e in measures.items()]),
                           path)
                rows = obs.get["rows"]
                if measures:
                    self._measured[run_id] = obs.get
        except Exception as err:
            self._record([(run_id, layer, table, None, time.monotonic() - started, "failed",
                           *_error_details(err))])
            raise
        self._record([(run_id, layer, table, int(rows), time.monotonic() - started, "ok", None, None, None)])
        return int(rows)

    def _load_layer(self, run_id: str, layer: str, *steps: dict[str, Callable[[], DataFrame]], publish: bool) -> dict[str, int]:
        """Write the tables of a layer; those of one step at the same time, the steps one after another."""
        started = time.monotonic()
        counts: dict[str, int] = {}

        def load(table: str, build: Callable[[], DataFrame]) -> int:
            self.spark.sparkContext.setLocalProperty("spark.scheduler.pool", table)
            return self.write_table(run_id, layer, table, build)

        try:
            for tables in steps:
                with ThreadPoolExecutor(len(tables)) as pool:
                    loads = {t: pool.submit(load, t, build) for t, build in tables.items()}
                counts |= {t: done.result() for t, done in loads.items()}
        except Exception as err:
            self._record([(run_id, layer, None, None, time.monotonic() - started, "failed",
                           *_error_details(err))])
            raise
        self._record([(run_id, layer, None, sum(counts.values()), time.monotonic() - started, "ok",
                       None, None, None)])
        if publish:
            self.publish(run_id, layer)
        return counts

    def load_bronze(self, source_root: str, run_id: str, publish: bool = True) -> dict[str, int]:
        """The six CSV feeds under ``source_root`` as typed bronze tables of run ``run_id``."""
        return self._load_layer(run_id, "bronze", self._feeds(source_root), publish=publish)

    def _feeds(self, source_root: str) -> dict[str, Callable[[], DataFrame]]:
        src = source_root.rstrip("/")
        return {t: (lambda t=t: read_feed(self.spark, f"{src}/{FEED_FILES[t]}", BRONZE[t])) for t in BRONZE_TABLES}

    def load_silver(self, run_id: str, run_ts: dt.datetime = silver.DEFAULT_RUN_TS,
                    bronze: dict[str, DataFrame] | None = None, bronze_run: str | None = None,
                    publish: bool = True) -> dict[str, int]:
        """Six silver tables of run ``run_id`` from bronze (given frames, a run, or the published one)."""
        if bronze is None:
            source = bronze_run or self.published_run("bronze")
            bronze = {t: self.spark.read.parquet(self.table_data(source, "bronze", t)) for t in BRONZE_TABLES}
        frames = {t: (lambda t=t: silver.TRANSFORMS[t](bronze[t], run_ts)) for t in BRONZE_TABLES}
        return self._load_layer(run_id, "silver", frames, publish=publish)

    def publish_gold(self, run_id: str, silver_tables: dict[str, DataFrame] | None = None,
                     silver_run: str | None = None, publish: bool = True) -> dict[str, int]:
        """Both dimensions and the fact of run ``run_id``, materialised, from one silver run.

        The dimensions are written first and the fact is keyed against the
        written dimensions, so every fact key names a row published with it.
        """
        if silver_tables is None:
            source = silver_run or self.published_run("silver")
            silver_tables = {t: self.spark.read.parquet(self.table_data(source, "silver", t))
                             for t in BRONZE_TABLES}
        dims: dict[str, gold.Numbered] = {}

        def dim_customers():
            dims["dim_customers"] = gold.gold_dim_customers(
                silver_tables["crm_cust_info"], silver_tables["erp_cust_az12"], silver_tables["erp_loc_a101"])
            return dims["dim_customers"].df

        def dim_products():
            dims["dim_products"] = gold.gold_dim_products(silver_tables["crm_prd_info"],
                                                          silver_tables["erp_cat_g1v2"])
            return dims["dim_products"].df

        def fact_sales():
            written = {}
            for name in ("dim_products", "dim_customers"):
                df = self.spark.read.parquet(self.table_data(run_id, "gold", name))
                rows = dims[name].rows if name in dims else df.count()
                written[name] = gold.Numbered(df, rows)
            return gold.gold_fact_sales(silver_tables["crm_sales_details"], written["dim_products"],
                                        written["dim_customers"])

        return self._load_layer(run_id, "gold", {"dim_customers": dim_customers, "dim_products": dim_products},
                                {"fact_sales": fact_sales}, publish=publish)

    def publish_marts(self) -> DataFrame:
        """Store the flat and the summary sales table of the published gold run; rows and amount of each.

        Both are stored in the gold run that they come from, so readers of a run see
        marts that fit its star, and those of a newer run take their place with it.
        A run that has its marts already keeps them.
        """
        now = self.snapshot()
        self._store_marts(now)
        self.publish_views()
        return self._amounts(now, "gold", MARTS)

    def _store_marts(self, now: Snapshot) -> None:
        run_id = now.runs["gold"]

        def flat():
            return marts.flat_from_star(*[now.read("gold", t) for t in ("fact_sales", "dim_products", "dim_customers")])

        self.write_table(run_id, "gold", "sales_flat", flat)
        self.write_table(run_id, "gold", "sales_summary", lambda: marts.sales_summary(now.read("gold", "sales_flat")))

    def _amounts(self, now: Snapshot, layer: str, tables: Iterable[str]) -> DataFrame:
        return self.spark.sql(
            " UNION ALL ".join(f"""SELECT '{t}' AS name, count(1) AS row_count,
                                     coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount FROM {{{t}}}"""
                               for t in tables), **{t: now.read(layer, t) for t in tables})

    def publish_reports(self) -> DataFrame:
        """Store the standing sales reports of the published gold run, shown together; rows and amount of each.

        They are the layer ``reports``, a run of its own: gold may be published anew
        meanwhile, and until all reports are stored readers see the earlier ones.
        """
        now, run_id = self.snapshot(), new_run_id()
        self._store_marts(now)
        flat = now.read("gold", "sales_flat")
        self._load_layer(run_id, "reports", {
            name: (lambda build=build, name=name: build(now.read("gold", "fact_sales") if name == "customer_lifetime_value" else flat))
            for name, build in reports.STANDING.items()}, publish=True)
        return self._amounts(self.snapshot(), "reports", reports.STANDING)

    def refresh(self, source_root: str, run_id: str | None = None,
                run_ts: dt.datetime = silver.DEFAULT_RUN_TS) -> dict[tuple[str, str], int]:
        """The whole warehouse from CSV feeds, published only once all three layers are complete."""
        return self.rebuild(self._feeds(source_root), run_id or new_run_id(), run_ts)

    def rebuild(self, bronze: dict[str, Callable[[], DataFrame]], run_id: str,
                run_ts: dt.datetime = silver.DEFAULT_RUN_TS) -> dict[tuple[str, str], int]:
        """All layers of run ``run_id`` from functions that give its bronze tables, published together."""
        counts = {"bronze": self._load_layer(run_id, "bronze", bronze, publish=False),
                  "silver": self.load_silver(run_id, run_ts, bronze_run=run_id, publish=False),
                  "gold": self.publish_gold(run_id, silver_run=run_id, publish=False)}
        self.publish(run_id, *LAYERS)
        return {(layer, table): n for layer, tables in counts.items() for table, n in tables.items()}

    def apply_deliveries(self, lines: DataFrame, run_id: str | None = None,
                         run_ts: dt.datetime = silver.DEFAULT_RUN_TS) -> bool:
        """Add delivered CRM files to the published warehouse as a new run; False if all were applied before.

        Each file name counts once, from its earliest delivery.  The run first
        stores the list of its files, so when it is stopped and started again
        under its id it applies just those, whatever has arrived since.  The list
        and the rejected lines (``feed_quarantine``) are published with the run's
        tables.  Dimensions and fact are keyed anew: a sale stored earlier finds
        its customer or product once that is delivered.
        """
        run_id, before, sql = run_id or new_run_id(), self.snapshot(), self.spark.sql

        def with_earlier(table: str, new: DataFrame) -> DataFrame:
            earlier = committed_attempt(self.spark, self.table_path(before.runs["bronze"], "bronze", table))
            return self.spark.read.parquet(earlier).unionByName(new) if earlier else new

        def applied_files() -> DataFrame:
            arrived = sql("SELECT DISTINCT file_name FROM {l}", l=deliveries.data_lines(lines))
            return sql("SELECT file_name, min(run_id) AS run_id FROM {a} GROUP BY file_name",
                       a=with_earlier("applied_files", arrived.selectExpr("file_name", "'~' AS run_id"))).selectExpr(
                "file_name", f"CASE run_id WHEN '~' THEN '{run_id}' ELSE run_id END AS run_id")

        self.write_table(run_id, "bronze", "applied_files", applied_files)
        files = self.spark.read.parquet(self.table_data(run_id, "bronze", "applied_files")).where(f"run_id = '{run_id}'")
        if files.isEmpty():
            return False
        new = sql("SELECT l.* FROM {l} l LEFT SEMI JOIN {f} f ON l.file_name = f.file_name",
                  l=deliveries.first_deliveries(lines), f=files)

        def table_with_deliveries(table: str) -> DataFrame:
            stored, feed = before.read("bronze", table), table.removeprefix("crm_")
            if feed not in deliveries.FEEDS:
                return stored
            return stored.unionByName(deliveries.parse_feed(new, feed).select(*BRONZE[table].names))

        self.write_table(run_id, "bronze", "feed_quarantine",
                         lambda: with_earlier("feed_quarantine", deliveries.feed_quarantine(new)))
        self.rebuild({t: (lambda t=t: table_with_deliveries(t)) for t in BRONZE_TABLES}, run_id, run_ts)
        return True


@dataclass(frozen=True)
class Snapshot:
    """Tables of the runs that were published at one moment."""

    warehouse: Warehouse
    runs: dict[str, str]

    def tables(self, layer: str) -> tuple[str, ...]:
        alone = [name.split(".")[1] for name in self.runs if name.startswith(f"{layer}.")]
        return tuple(dict.fromkeys([*(self._of_run(layer) if layer in self.runs else ()), *alone]))

    def _of_run(self, layer: str) -> Iterable[str]:
        if layer != "gold":
            return reports.STANDING if layer == "reports" else BRONZE_TABLES
        house = self.warehouse
        return [*GOLD_OBJECTS, *[t for t in MARTS if committed_attempt(
            house.spark, house.table_path(self.runs[layer], layer, t))]]

    def run(self, layer: str, table: str) -> str:
        """The run that a table is read from."""
        found = self.runs.get(f"{layer}.{table}", self.runs.get(layer))
        if found is None:
            raise FileNotFoundError(f"no published {layer} run in {self.warehouse.root}")
        return found

    def path(self, layer: str, table: str) -> str:
        return self.warehouse.table_data(self.run(layer, table), layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        return self.warehouse.spark.read.parquet(self.path(layer, table))

    def applied_files(self) -> DataFrame:
        """Names of the delivered files in these tables, with the run that applied each."""
        house = self.warehouse
        stored = committed_attempt(house.spark, house.table_path(self.runs["bronze"], "bronze", "applied_files"))
        return house.spark.read.parquet(stored) if stored else house.spark.createDataFrame([], "file_name string, run_id string")


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def _error_details(err: Exception) -> tuple:
    error_class = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    sql_state = getattr(err, "getSqlState", None)
    return ((error_class() if callable(error_class) else type(err).__name__) or type(err).__name__,
            sql_state() if callable(sql_state) else None,
            str(err))


def counts_frame(spark: SparkSession, counts: dict, names: tuple[str, ...]) -> DataFrame:
    """Row counts reported by a layer job as a small DataFrame."""
    rows = [(*(k if isinstance(k, tuple) else (k,)), v) for k, v in counts.items()]
    schema = ", ".join(f"{n} string" for n in names) + ", row_count bigint"
    return spark.createDataFrame(rows, schema)


# Reference SQL (DuckDB) of the row counts reported by the layer jobs.
LOAD_SILVER_SQL = """
SELECT 'crm_cust_info' AS table_name, count(*) AS row_count FROM s_cust
UNION ALL SELECT 'crm_prd_info', count(*) FROM s_prd
UNION ALL SELECT 'crm_sales_details', count(*) FROM s_sales
UNION ALL SELECT 'erp_cat_g1v2', count(*) FROM s_cat
UNION ALL SELECT 'erp_cust_az12', count(*) FROM s_demo
UNION ALL SELECT 'erp_loc_a101', count(*) FROM s_loc
"""

PUBLISH_GOLD_SQL = """
SELECT 'dim_customers' AS name, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
"""
