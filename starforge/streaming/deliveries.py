"""Streaming ingestion of delivered CRM files.

The source is a landing folder of delivered lines (the ``feed_lines`` layout:
file name, line number, text, arrival time; one file for each arrival), read with
``readStream`` so Spark tracks which files were consumed in the query's checkpoint.
A batch takes the arrivals that wait, oldest first, up to ``BATCH_BYTES``: a stream
that catches up costs what was delivered, not a round of jobs for each small
arrival.  Results don't depend on how arrivals fall into batches.  Each micro-batch
is handled by ``foreachBatch`` with write-once outputs named after the batch
id: a batch replayed after a stop finds what it already committed and adds
nothing, so a restart neither loses nor repeats a delivery.  A small log of consumed deliveries makes
later deliveries of an already ingested file name add nothing.

What a stream carries from batch to batch (this log, customer records, daily
totals) is merged into one table every ``MERGED_EVERY`` batches, so a batch reads
that table and the few batches since, however long the stream has run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from starforge.functions.cleanse import parse_int_date, repair_sales_amount
from starforge.operators.dedup import latest_per_key
from starforge.plans.merges import cleaned_customers, merge_latest_records
from starforge.plans.silver import DEFAULT_RUN_TS
from starforge.schemas import BRONZE, FEED_LINES
from starforge.sources import deliveries
from starforge.sources.storage import batch_names, read_batches, write_once

MERGED_EVERY = 20
BATCH_BYTES = 256 * 1024 * 1024


def read_deliveries(spark: SparkSession, landing: str) -> DataFrame:
    """The landing folder as a stream, oldest files first; a batch has at least one file."""
    return spark.readStream.schema(FEED_LINES).option("maxBytesPerTrigger", BATCH_BYTES).parquet(landing)


class DeliveryStream:
    """Bookkeeping shared by the streaming jobs: batch-keyed outputs, carried state and the delivery log.

    ``feed`` names the feed to take; without it the stream takes all of them.
    """

    def __init__(self, spark: SparkSession, root: str, feed: str | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.folder = f"source_crm/{feed}/" if feed else ""

    def path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{name}"
        return base if batch_id is None else f"{base}/batch={batch_id}"

    def carried(self, name: str, batch_id: int, session: SparkSession | None = None) -> DataFrame | None:
        """What batches before ``batch_id`` left under ``name``, with ``batch`` (a replayed batch ignores its own)."""
        session = session or self.spark
        last = batch_id // MERGED_EVERY * MERGED_EVERY - 1
        merged = read_batches(session, self.path(f"{name}_merged"), [last]) if last > 0 else None
        since = read_batches(session, self.path(name), range(-1 if merged is None else last + 1, batch_id))
        return since if merged is None else merged if since is None else merged.unionByName(since)

    def carry(self, name: str, batch_id: int, df: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Write a batch's addition to the state ``name``; every so often ``merge`` turns all of it into one table."""
        self.write(name, batch_id, df)
        if (batch_id + 1) % MERGED_EVERY == 0:
            session = df.sparkSession
            state, own = self.carried(name, batch_id, session), read_batches(session, self.path(name), [batch_id])
            self.write(f"{name}_merged", batch_id, merge(own if state is None else state.unionByName(own)))

    def state(self, name: str) -> DataFrame | None:
        """The state ``name`` after the latest batch."""
        return self.carried(name, max(map(int, batch_names(self.spark, self.path(name))), default=-1) + 1)

    def new_deliveries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Lines of this feed from deliveries of file names not ingested by earlier batches,
        keeping only the earliest delivery of each file name within the batch.
        An arrival that landed twice in the batch counts once.

        They are kept in the executors until ``finish``, as each output reads them.
        A batch is small, so they are dealt into one part for each core: every
        output would otherwise run a task and write a file for each shuffle partition.
        """
        session = batch.sparkSession
        lines = session.sql(f"SELECT * FROM {{b}} WHERE startswith(file_name, '{self.folder}')", b=batch)
        line = ["file_name", "line_no"]
        lines = deliveries.first_deliveries(lines).repartition(session.sparkContext.defaultParallelism, *line).dropDuplicates(line)
        seen = self.carried("ingested", batch_id, session)
        if seen is not None:
            lines = session.sql("SELECT l.* FROM {l} l LEFT ANTI JOIN {s} s ON l.file_name = s.file_name",
                                l=lines, s=seen)
        self.kept = lines.persist()
        # ``spark.sql`` forgets the kept rows of a DataFrame that was its argument, but not those below a filter.
        # This one drops nothing: lines without a file name are gone by now.
        return self.kept.where("file_name IS NOT NULL")

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Write a batch's output once; a replayed batch finds it committed and adds nothing."""
        write_once(df, self.path(name, batch_id))

    def finish(self, batch_id: int, lines: DataFrame) -> None:
        """Quarantine the batch's rejected lines and log its deliveries as ingested."""
        self.write("quarantine", batch_id, deliveries.feed_quarantine(lines))
        self.carry("ingested", batch_id, lines.selectExpr("file_name", "received_at").distinct(),
                   lambda all_files: all_files.drop("batch"))
        self.kept.unpersist()

    def read(self, name: str) -> DataFrame:
        """The output ``name`` of all batches."""
        return read_batches(self.spark, self.path(name))


def _run(stream: DataFrame, handler, checkpoint: str, once: bool):
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if once else query
    return query.start()


def start_sales_ingest(spark: SparkSession, landing: str, root: str, once: bool = True):
    """Append every accepted sales line of each newly delivered file to the bronze sales table."""
    book = DeliveryStream(spark, root, "sales_details")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = book.new_deliveries(batch, batch_id)
        book.write("bronze_sales", batch_id, deliveries.parse_feed(lines, "sales_details"))
        book.finish(batch_id, lines)

    return _run(read_deliveries(spark, landing), handle, f"{root}/_checkpoint", once), book


def ingested_sales(book: DeliveryStream) -> DataFrame:
    cols = ["file_name", "line_no", "received_at"] + BRONZE["crm_sales_details"].names
    return book.read("bronze_sales").select(*cols)


def start_customer_upserts(spark: SparkSession, landing: str, root: str, initial: DataFrame, once: bool = True):
    """Keep the newest record per customer up to date from delivered customer files.

    Merge on read: the starting state (newest raw record per customer) is
    written once, and each micro-batch writes only the merged records of the
    customers it touches, so a batch costs what it delivers, not the size of
    the customer table.  The current table is, per customer, the record of the
    latest batch that touched it.
    """
    book = DeliveryStream(spark, root, "cust_info")
    write_once(latest_per_key(initial, "cst_id", "cst_create_date"), book.path("state", -1))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        lines = book.new_deliveries(batch, batch_id)
        incoming = deliveries.parse_feed(lines, "cust_info").select(*BRONZE["crm_cust_info"].names)
        touched = session.sql("""SELECT s.* FROM {s} s LEFT SEMI JOIN
                                   (SELECT DISTINCT cst_id FROM {i} WHERE cst_id IS NOT NULL) i
                                 ON s.cst_id = i.cst_id""",
                              s=book.carried("state", batch_id, session), i=incoming)
        book.carry("state", batch_id, merge_latest_records(newest_state(touched), incoming), newest_state)
        book.finish(batch_id, lines)

    return _run(read_deliveries(spark, landing), handle, f"{root}/_checkpoint", once), book


def newest_state(states: DataFrame) -> DataFrame:
    """Per customer, the record written by the latest batch (a partial aggregate, no full sort)."""
    cols = [c for c in states.columns if c != "batch"]
    packed = ", ".join(cols)
    picked = ", ".join(f"_r.{c} AS {c}" for c in cols)
    return states.sparkSession.sql(
        f"SELECT {picked} FROM (SELECT max_by(struct({packed}), batch) AS _r FROM {{s}} GROUP BY cst_id)",
        s=states)


def current_customers(book: DeliveryStream, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return cleaned_customers(newest_state(book.state("state")), run_ts)


def start_daily_revenue(spark: SparkSession, landing: str, root: str, lateness_days: int = 7,
                        once: bool = True):
    """Daily revenue by order date, lines arriving more than ``lateness_days`` late counted apart.

    The watermark of each delivery is the greatest order date seen in earlier
    deliveries minus ``lateness_days``; lines dated before it are late.
    Each batch passes that greatest date on and appends what it adds to each day.
    """
    book = DeliveryStream(spark, root, "sales_details")
    order_date = parse_int_date("sls_order_dt", strict=False)
    amount = repair_sales_amount("sls_sales", "sls_quantity", "sls_price")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = book.new_deliveries(batch, batch_id)
        parsed = spark.sql(f"""SELECT received_at, {order_date} AS order_date, {amount} AS amount
                               FROM {{p}}""", p=deliveries.parse_feed(lines, "sales_details"))
        dated = spark.sql("SELECT * FROM {p} WHERE order_date IS NOT NULL", p=parsed)
        earlier = read_batches(spark, book.path("progress"), [batch_id - 1])
        carried = None if earlier is None else earlier.first().max_order_date
        # One row per delivery in this batch: its greatest order date (bounded by deliveries).
        per_delivery = sorted(spark.sql("SELECT received_at, max(order_date) FROM {d} GROUP BY received_at",
                                        d=dated).collect())
        marks, seen = [], carried
        for received_at, greatest in per_delivery:
            marks.append((received_at, None if seen is None else seen - dt.timedelta(days=lateness_days)))
            seen = greatest if seen is None else max(seen, greatest)
        watermarks = spark.createDataFrame(marks, "received_at timestamp_ntz, watermark date")
        book.carry("deltas", batch_id, spark.sql(
            """SELECT d.order_date,
                 coalesce(CAST(sum(CASE WHEN NOT late THEN amount END) AS BIGINT), 0) AS sales_amount,
                 count_if(NOT late) AS lines, count_if(late) AS late_lines
               FROM (SELECT d.*, coalesce(d.order_date < w.watermark, false) AS late
                     FROM {d} d JOIN {w} w ON d.received_at = w.received_at) d
               GROUP BY d.order_date""", d=dated, w=broadcast(watermarks)), _summed_days)
        book.write("progress", batch_id, spark.createDataFrame([(seen,)], "max_order_date date"))
        book.finish(batch_id, lines)

    return _run(read_deliveries(spark, landing), handle, f"{root}/_checkpoint", once), book


def _summed_days(deltas: DataFrame) -> DataFrame:
    return deltas.sparkSession.sql(
        """SELECT order_date, CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
             CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(late_lines) AS BIGINT) AS late_lines
           FROM {d} GROUP BY order_date""", d=deltas)


def daily_revenue(book: DeliveryStream) -> DataFrame:
    return _summed_days(book.state("deltas"))


# Audit columns by the output that they count.
_AUDITED = ", ".join(f"coalesce(sum(n) FILTER (WHERE what = '{output}'), 0) AS {name}" for output, name in {
    "files": "files", "ingested": "ingested", "quarantine": "rejected_lines", "bronze_sales_details": "sales_lines",
    "bronze_cust_info": "customer_lines", "bronze_prd_info": "product_lines"}.items())


def start_audited_ingest(spark: SparkSession, landing: str, root: str, once: bool = True):
    """Append the accepted lines of all CRM feeds to their bronze tables, with an audit row for each arrival.

    The row says how many files arrived and how many of them were there before,
    what was stored and rejected, and how much the stream has stored so far.  An
    arrival that lands again and adds nothing leaves no second row.
    """
    book = DeliveryStream(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        lines = book.new_deliveries(batch, batch_id)
        for feed in deliveries.FEEDS:
            book.write(f"bronze_{feed}", batch_id, deliveries.parse_feed(lines, feed))
        book.finish(batch_id, lines)
        counts = session.sql("SELECT received_at, 'files' AS what, count(DISTINCT file_name) AS n FROM {b} GROUP BY 1", b=batch)
        for output in ("ingested", "quarantine", *(f"bronze_{feed}" for feed in deliveries.FEEDS)):
            counts = counts.unionByName(session.sql(
                f"SELECT received_at, '{output}' AS what, count(1) AS n FROM {{o}} GROUP BY 1",
                o=read_batches(session, book.path(output), [batch_id])))
        earlier = read_batches(session, book.path("stored"), [batch_id - 1])
        before = 0 if earlier is None else earlier.first().stored_total
        # One row for each arrival in the batch, so the running total is over a handful of rows.
        rows = session.sql(
            f"""SELECT received_at, files, files - ingested AS repeated_files, sales_lines, customer_lines, product_lines,
                  rejected_lines, {before} + sum(sales_lines + customer_lines + product_lines)
                                             OVER (ORDER BY received_at) AS stored_total, 'ok' AS status
                FROM (SELECT received_at, {_AUDITED} FROM {{c}} GROUP BY received_at)""", c=counts)
        audited = book.carried("audit", batch_id, session)
        if audited is not None:
            rows = session.sql("""SELECT r.* FROM {r} r LEFT JOIN (SELECT DISTINCT received_at FROM {a}) a
                                    ON r.received_at = a.received_at
                                  WHERE a.received_at IS NULL OR r.files > r.repeated_files""", r=rows, a=audited)
        book.carry("audit", batch_id, rows, lambda all_rows: all_rows.drop("batch"))
        stored = read_batches(session, book.path("audit"), [batch_id]).agg({"stored_total": "max"}).first()[0]
        book.write("stored", batch_id, session.createDataFrame([(before if stored is None else stored,)], "stored_total long"))

    return _run(read_deliveries(spark, landing), handle, f"{root}/_checkpoint", once), book


def batch_audit(book: DeliveryStream) -> DataFrame:
    """The audit rows of all arrivals so far."""
    return book.state("audit").drop("batch")
