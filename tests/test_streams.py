"""Streamed deliveries: what each arrival stored, rejected or repeated."""

import datetime as dt

from starforge.schemas import FEED_LINES
from starforge.sources import deliveries
from starforge.sources.storage import batch_names
from starforge.streaming import deliveries as streams

# Made-up deliveries: (day, file, lines after the header).
SALES = "source_crm/sales_details/2025-11-01/a.csv"
CUSTOMERS = "source_crm/cust_info/2025-11-02/b.csv"
GOOD, BAD = "SO1,P-1,7,20251101,20251102,20251103,10,1,10", "SO2,P-1,7,20251101,20251102,20251103,n/a,1,10"
ARRIVALS = [
    [(1, SALES, [GOOD, GOOD, BAD, ""])],
    [(2, SALES, [GOOD, GOOD, BAD, ""]), (2, CUSTOMERS, ["7,CU7,Ann,Lee,S,F,2025-11-02"])],
    [(3, SALES, [GOOD])],
]


def land(spark, folder, arrival):
    rows = [(name, n, line, dt.datetime(2025, 11, day)) for day, name, lines in arrival
            for n, line in enumerate(["header", *lines], 1)]
    spark.createDataFrame([{"file_name": f, "line_no": n, "line": x, "received_at": t} for f, n, x, t in rows],
                          FEED_LINES).coalesce(1).write.mode("append").parquet(folder)


def test_each_arrival_leaves_one_audit_row(spark, tmp_path):
    landing, root = f"{tmp_path}/landing", f"{tmp_path}/bronze"
    for arrival in [*ARRIVALS, ARRIVALS[0]]:
        land(spark, landing, arrival)
        query, book = streams.start_audited_ingest(spark, landing, root)
        query.awaitTermination()
    found = [tuple(r)[1:] for r in streams.batch_audit(book).orderBy("received_at").collect()]
    assert found == [(1, 0, 2, 0, 0, 1, 2, "ok"), (2, 1, 0, 1, 0, 0, 3, "ok"), (1, 1, 0, 0, 0, 0, 3, "ok")]
    assert book.read("bronze_sales_details").count() == 2 and book.read("bronze_cust_info").count() == 1
    assert book.read("quarantine").count() == 1


def test_waiting_arrivals_share_a_batch(spark, tmp_path):
    landing, root = f"{tmp_path}/landing", f"{tmp_path}/bronze"
    for arrival in [*ARRIVALS, ARRIVALS[0]]:
        land(spark, landing, arrival)
    query, book = streams.start_audited_ingest(spark, landing, root)
    query.awaitTermination()
    assert batch_names(spark, book.path("audit")) == ["0"]
    found = [tuple(r)[1:] for r in streams.batch_audit(book).orderBy("received_at").collect()]
    assert found == [(1, 0, 2, 0, 0, 1, 2, "ok"), (2, 1, 0, 1, 0, 0, 3, "ok"), (1, 1, 0, 0, 0, 0, 3, "ok")]
    assert book.read("bronze_sales_details").count() == 2 and book.read("quarantine").count() == 1


def test_lines_of_a_batch_are_read_once_for_all_outputs(spark, tmp_path):
    land(spark, f"{tmp_path}/landing", ARRIVALS[0])
    book = streams.DeliveryStream(spark, f"{tmp_path}/bronze", "sales_details")
    lines = book.new_deliveries(spark.read.parquet(f"{tmp_path}/landing"), 0)
    for _ in range(2):
        output = deliveries.feed_quarantine(lines)
        assert "InMemoryRelation" in output._jdf.queryExecution().withCachedData().toString()
        assert output.count() == 1
    book.finish(0, lines)
    assert not book.kept.is_cached


def test_a_line_is_split_once(spark, tmp_path):
    land(spark, f"{tmp_path}/landing", ARRIVALS[0])
    sales = deliveries.parse_feed(spark.read.parquet(f"{tmp_path}/landing"), "sales_details")
    assert sales._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert sales.count() == 2


def test_outputs_of_a_small_batch_need_few_tasks(spark, tmp_path):
    land(spark, f"{tmp_path}/landing", ARRIVALS[0])
    book, cores = streams.DeliveryStream(spark, f"{tmp_path}/bronze", "sales_details"), spark.sparkContext.defaultParallelism
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5 * cores)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    lines = book.new_deliveries(session.read.parquet(f"{tmp_path}/landing"), 0)
    assert lines.rdd.getNumPartitions() <= cores and lines.count() == 5
    book.kept.unpersist()
