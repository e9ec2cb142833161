"""Web archives: an exact round trip."""

import hashlib
from base64 import b32encode

from starforge.llm.archive import SAMPLE_PAGES, dictionary_sample, read_archives, write_archives


def test_round_trip(spark, tmp_path):
    # The fourth page's text looks like the frame that ends a record.
    pages = [(1, "http://a/\r\nb c", "<p>same</p>"), (2, None, "<p>same</p>"), (5, "http://é", "<p>same</p>"), (7, "u", None),
             (8, "u", ""), (9, "u", "P*M\x18\x00\x00\x00\x00" * 50), (10, "u", "öß" * 200_000), (None, "u", "<p>same</p>")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 AS digest"),
                   f"{tmp_path}/archives")
    found = {r.page_id: r for r in read_archives(spark, f"{tmp_path}/archives").collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), found[page_id]
        kept = max(p for p, _, h in pages if (h or "") == (html or "") and p is not None)
        assert r.refers_to == (None if kept == page_id else kept)
        assert r.record_type == ("response" if kept == page_id else "revisit")
        assert (r.payload_bytes, r.payload_digest) == (len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.payload == (payload if kept == page_id else None)
    assert found[1].url == "http://a/%0D%0Ab%20c"


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/archives")
    assert read_archives(spark, f"{tmp_path}/archives").isEmpty()


def test_dictionary_sample_is_bounded_and_takes_repeated_pages_once(spark):
    pages = spark.sql("""SELECT id AS page_id, 'u' AS url, 'text' AS html FROM range(5000)
                         UNION ALL SELECT 1, 'same', 'text' FROM range(5000)""")
    found = dictionary_sample(pages).collect()
    assert SAMPLE_PAGES * 0.9 < len(found) <= SAMPLE_PAGES
    assert len({(r.page_id, r.url) for r in found}) == len(found)


def test_files_are_bounded_and_each_is_complete(spark, tmp_path):
    pages = spark.range(1000, numPartitions=1).selectExpr("id AS page_id", "'u' AS url", "repeat(md5(string(id)), 50) AS html")
    write_archives(pages, f"{tmp_path}/archives", file_records=30)
    files = list((tmp_path / "archives").glob("part-*"))
    assert len(files) >= 1000 / 30
    found = [r.page_id for r in read_archives(spark, f"{tmp_path}/archives").select("page_id").collect()]
    assert sorted(found) == list(range(1000))
    assert read_archives(spark, str(files[-1])).count() <= 30
