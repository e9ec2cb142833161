"""Web archives (WARC) of individually compressed records that share a Zstandard dictionary.

A dictionary is built from a bounded sample of the records.  Every archive file
begins with a skippable frame that holds it, followed by one compressed frame
for each record, so a reader can start at any record.  Spark's own text writer
commits the files, which lets them go to any file system and survive lost
executors; the line separator it needs after each row is an empty skippable
frame, which decoders pass over.

Of pages with equal payloads, one is archived in full and the others as revisit
records that refer to it.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
SAMPLE_PAGES, SAMPLE_BYTES = 500, 50_000
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
SLICE = 16 << 10
# A task begins a new archive file after so many records.
FILE_RECORDS = 20_000

RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
          "payload binary")


def page_urn(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit of page ``refers_to`` with the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", page_urn(page_id)),
            ("WARC-Page-ID", page_id),
            ("WARC-Target-URI", None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)),
            ("WARC-Payload-Digest", "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode())]
    if refers_to is not None:
        head += [("WARC-Refers-To", page_urn(refers_to)), ("WARC-Refers-To-Page-ID", refers_to),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head if v is not None)).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The page of one record; a response's length and digest are taken from its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    whole = fields["WARC-Type"] == "response"
    number = lambda name: int(fields[name]) if name in fields else None
    return {"page_id": number("WARC-Page-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To-Page-ID"),
            "payload_bytes": len(payload) if whole else int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": b32encode(hashlib.sha1(payload).digest()).decode() if whole
            else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload if whole else None}


def build_dictionary(records: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A Zstandard dictionary of typical content; too few records for training serve as they are."""
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-size:]


def _frames(data: memoryview) -> Iterator[bytes]:
    """The records of one archive file."""
    at, reader = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic = int.from_bytes(data[at:at + 4], "little")
        if magic in SKIPPABLE:
            size = int.from_bytes(data[at + 4:at + 8], "little")
            if magic == DICTIONARY_MAGIC and size:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[at + 8:at + 8 + size]))
            at += 8 + size
        else:
            # Frames say how long their content is, not how long they are: they are read in slices, and what follows
            # a frame in its last slice is left over.
            frame, body = reader.decompressobj(), []
            while not frame.eof:
                if at >= len(data):
                    raise ValueError("the archive ends within a record")
                body.append(frame.decompress(data[at:at + SLICE]))
                at = min(len(data), at + SLICE)
            at -= len(frame.unused_data)
            yield b"".join(body)


def dictionary_sample(rows: DataFrame) -> DataFrame:
    """At most ``SAMPLE_PAGES`` pages with the beginning of their text, spread evenly over all pages.

    Pages fall into that many buckets by a hash of id and address, and each
    bucket gives the page with the smallest hash.  Only the hashes are compared,
    so texts are read for the chosen pages alone.
    """
    return rows.sparkSession.sql(
        f"""WITH r AS (SELECT *, xxhash64(page_id, url) AS place FROM {{r}}),
                 c AS (SELECT min(place) AS place FROM r GROUP BY pmod(place, {SAMPLE_PAGES}))
            SELECT /*+ BROADCAST(c) */ r.place, first(struct(r.page_id, r.url, left(r.html, {SAMPLE_BYTES}) AS html)) AS page
            FROM r JOIN c ON r.place = c.place GROUP BY r.place""", r=rows).select("place", "page.*")


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   file_records: int = FILE_RECORDS) -> None:
    """Write one record for each page to archive files in the new folder ``path``, at most ``file_records`` to a file.

    The payload is the page's text in UTF-8; a null is an empty payload.  Of
    equal payloads, the page with the largest id is a response and the others
    revisit it.  Rows that repeat this id are responses too, and rows without an
    id are revisits unless no page with that payload has one.
    """
    spark = pages.sparkSession
    rows = pages.selectExpr(f"CAST(`{page_id}` AS BIGINT) AS page_id", f"CAST(`{url}` AS STRING) AS url",
                            f"coalesce(CAST(`{html}` AS STRING), '') AS html")
    dictionary = build_dictionary([warc_record(r.page_id, r.url, r.html.encode(), None)
                                   for r in sorted(dictionary_sample(rows).collect(), key=lambda r: r.place)])
    kept = spark.sql("""SELECT digest, page_id AS kept_id FROM (
                          SELECT sha1(html) AS digest, max(page_id) AS page_id, count(1) AS n FROM {r} GROUP BY 1)
                        WHERE n > 1""", r=rows)
    linked = spark.sql("""SELECT r.page_id, r.url, r.html, nullif(k.kept_id, r.page_id) AS refers_to
                          FROM (SELECT *, sha1(html) AS digest FROM {r}) r LEFT JOIN {k} k ON r.digest = k.digest""",
                       r=rows, k=kept)

    def compress(batches):
        shared = zstandard.ZstdCompressionDict(dictionary)
        writer, written = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=True), 0
        head = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        for batch in batches:
            frames = [writer.compress(warc_record(i.as_py(), u.as_py(), h.as_buffer().to_pybytes(), r.as_py()))
                      for i, u, h, r in zip(*batch.columns)]
            for k in range(-written % file_records, len(frames), file_records):
                frames[k] = head + frames[k]
            written += len(frames)
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    linked.mapInArrow(compress, "frame binary").selectExpr("CAST(frame AS STRING) AS value").write.option(
        "lineSep", EMPTY_FRAME.decode("ascii")).option("maxRecordsPerFile", file_records).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archive files in ``path``: page, url, type, payload and its length and digest."""
    def parse(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in _frames(memoryview(content.as_buffer())):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
