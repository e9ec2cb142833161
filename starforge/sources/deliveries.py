"""CRM delivery files kept as received lines: parsing, quarantine and file inventory.

A delivery is one file (``file_name``) received at one instant
(``received_at``); the folder after ``source_crm/`` names its feed, whose
columns are those of the typed table ``crm_<feed>``.  Line 1 is a header.  A
data line loses one trailing carriage return, blank lines are skipped, and the
rest is split on commas and bound by position.  A line that cannot be typed is
rejected with the first reason that applies, so loads never fail on dirt and
never drop a line silently: every data line is either parsed or quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, TimestampNTZType

from starforge.schemas import BRONZE, MAX_TEXT_LENGTH

FEEDS = {
    "cust_info": BRONZE["crm_cust_info"],
    "prd_info": BRONZE["crm_prd_info"],
    "sales_details": BRONZE["crm_sales_details"],
}
# Integer-coded yyyyMMdd dates of the sales feed.
INT_DATES = {"sls_order_dt", "sls_ship_dt", "sls_due_dt"}

INT_RANGE = 2147483647


def _field(i: int) -> str:
    return f"get(_f, {i})"


def _number_ok(v: str, sql_type: str) -> str:
    return f"({v} = '' OR ({v} RLIKE '^-?[0-9]+\\\\z' AND try_cast({v} AS {sql_type}) IS NOT NULL))"


# Shapes of date and timestamp text, spelled without brace quantifiers so the
# SQL can pass through ``spark.sql``'s DataFrame-argument formatting.
_D2 = "[0-9][0-9]"
DATE_SHAPE = f"{_D2}{_D2}-{_D2}-{_D2}"
TIMESTAMP_SHAPE = f"{DATE_SHAPE}( {_D2}:{_D2}:{_D2})?"


def _date_ok(v: str) -> str:
    return f"({v} = '' OR ({v} RLIKE '^{DATE_SHAPE}\\\\z' AND try_cast({v} AS DATE) IS NOT NULL))"


def _timestamp_ok(v: str) -> str:
    shape = f"^{TIMESTAMP_SHAPE}\\\\z"
    return f"({v} = '' OR ({v} RLIKE '{shape}' AND try_cast({v} AS TIMESTAMP_NTZ) IS NOT NULL))"


def reject_reason(feed: str) -> str:
    """SQL for the first reason a split line ``_f`` of ``feed`` cannot be typed, or null."""
    fields = FEEDS[feed].fields
    numbers, dates, texts = [], [], []
    for i, f in enumerate(fields):
        v = _field(i)
        if isinstance(f.dataType, (IntegerType, LongType)):
            numbers.append(_number_ok(v, "INT" if isinstance(f.dataType, IntegerType) else "BIGINT"))
            if f.name in INT_DATES:
                dates.append(f"(length({v}) <> 8 OR try_to_date({v}, 'yyyyMMdd') IS NOT NULL)")
        elif isinstance(f.dataType, DateType):
            dates.append(_date_ok(v))
        elif isinstance(f.dataType, TimestampNTZType):
            dates.append(_timestamp_ok(v))
        elif isinstance(f.dataType, StringType):
            texts.append(f"char_length({v}) > {MAX_TEXT_LENGTH}")
    branches = [f"WHEN size(_f) <> {len(fields)} THEN 'field_count'",
                f"WHEN NOT ({' AND '.join(numbers)}) THEN 'bad_number'"]
    if dates:
        branches.append(f"WHEN NOT ({' AND '.join(dates)}) THEN 'bad_date'")
    branches.append(f"WHEN {' OR '.join(texts)} THEN 'too_long'")
    if feed == "sales_details":
        q, p = _field(7), _field(8)
        branches.append(f"WHEN try_cast({q} AS BIGINT) * abs(try_cast({p} AS BIGINT)) "
                        f"NOT BETWEEN {-INT_RANGE - 1} AND {INT_RANGE} THEN 'overflow'")
    return "CASE " + " ".join(branches) + " END"


def typed_fields(feed: str) -> str:
    """SQL projecting a split, accepted line ``_f`` of ``feed`` onto the typed table's columns."""
    out = []
    for i, f in enumerate(FEEDS[feed].fields):
        v = f"nullif({_field(i)}, '')"
        out.append(f"CAST({v} AS {f.dataType.simpleString()}) AS {f.name}")
    return ", ".join(out)


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of the three CRM feeds, each with its feed name and split fields ``_f``.

    The fields are exploded from an array of one, as Spark would otherwise move
    filters below the split and split a line again for every field they look at.
    """
    feeds = ", ".join(f"'{f}'" for f in FEEDS)
    return lines.sparkSession.sql(
        f"""SELECT file_name, line_no, received_at, line, feed, _f FROM (
              SELECT *, regexp_extract(file_name, '^source_crm/([^/]+)/', 1) AS feed,
                CASE WHEN endswith(line, '\\r') THEN substring(line, 1, length(line) - 1) ELSE line END AS body
              FROM {{lines}} WHERE line_no > 1)
            LATERAL VIEW explode(array(split(body, ',', -1))) fields AS _f
            WHERE body <> '' AND feed IN ({feeds})""", lines=lines)


def _with_reason(lines: DataFrame) -> DataFrame:
    reason = "CASE feed " + " ".join(f"WHEN '{f}' THEN {reject_reason(f)}" for f in FEEDS) + " END"
    return lines.sparkSession.sql(f"SELECT *, {reason} AS reason FROM {{d}}", d=data_lines(lines))


def feed_quarantine(lines: DataFrame) -> DataFrame:
    """Every data line, per delivery, that cannot be typed, with the first reason that applies."""
    return lines.sparkSession.sql(
        "SELECT file_name, line_no, received_at, feed, reason, line FROM {r} WHERE reason IS NOT NULL",
        r=_with_reason(lines))


def parse_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Accepted data lines of one feed as typed rows, with their file, line number and arrival.

    Only this feed's lines are parsed, so the quarantine rule of this feed alone
    is evaluated; a file delivered twice gives its rows twice.
    """
    feed_lines = lines.sparkSession.sql(
        f"SELECT * FROM {{lines}} WHERE startswith(file_name, 'source_crm/{feed}/')", lines=lines)
    return lines.sparkSession.sql(
        f"""SELECT file_name, line_no, received_at, {typed_fields(feed)}
            FROM {{d}} WHERE feed = '{feed}' AND ({reject_reason(feed)}) IS NULL""",
        d=data_lines(feed_lines))


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Only the lines of the earliest delivery of each file name (later redeliveries dropped).

    The per-file minimum is an aggregate with one row per file, joined back on
    the file name.
    """
    return lines.sparkSession.sql(
        """SELECT l.* FROM {lines} l JOIN (SELECT file_name, min(received_at) AS first_received
                                            FROM {lines} GROUP BY file_name) f
           ON l.file_name = f.file_name AND l.received_at = f.first_received""", lines=lines)


def feed_file_inventory(lines: DataFrame) -> DataFrame:
    """One row per delivered file: feed, delivery day, deliveries, data and bad lines, line endings."""
    reasons = _with_reason(lines).select("file_name", "line_no", "received_at", "reason")
    return lines.sparkSession.sql(
        """WITH files AS (SELECT file_name, count(DISTINCT received_at) AS deliveries,
                            min(received_at) AS first_received FROM {lines} GROUP BY file_name),
                first AS (SELECT l.*, f.deliveries, f.first_received FROM {lines} l JOIN files f
                          ON l.file_name = f.file_name AND l.received_at = f.first_received)
           SELECT x.file_name, regexp_extract(x.file_name, '^source_crm/([^/]+)/', 1) AS feed,
             try_cast(regexp_extract(x.file_name, '^source_crm/[^/]+/([^/]+)/', 1) AS DATE) AS delivery_date,
             first(x.deliveries) AS deliveries, first(x.first_received) AS first_received,
             count_if(x.line_no > 1 AND x.line <> '' AND x.line <> '\\r') AS data_lines,
             count_if(r.reason IS NOT NULL) AS bad_lines,
             bool_and(endswith(x.line, '\\r')) AS crlf
           FROM first x LEFT JOIN {reasons} r
             ON x.file_name = r.file_name AND x.line_no = r.line_no AND x.received_at = r.received_at
           GROUP BY x.file_name""", lines=lines, reasons=reasons)


def delivery_latency(lines: DataFrame) -> DataFrame:
    """Per feed and delivery day: days from order date to arrival of the accepted sales lines of first deliveries."""
    return lines.sparkSession.sql(
        """SELECT regexp_extract(file_name, '^source_crm/([^/]+)/', 1) AS feed,
             try_cast(regexp_extract(file_name, '^source_crm/[^/]+/([^/]+)/', 1) AS DATE) AS delivery_date,
             count(1) AS lines, count(lag) AS dated_lines, min(lag) AS min_lag_days,
             CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY lag) AS INT) AS median_lag_days,
             avg(lag) AS avg_lag_days, max(lag) AS max_lag_days
           FROM (SELECT file_name, datediff(CAST(received_at AS DATE), CASE WHEN length(sls_order_dt) = 8
                          THEN to_date(CAST(sls_order_dt AS STRING), 'yyyyMMdd') END) AS lag FROM {sales})
           GROUP BY 1, 2""", sales=parse_feed(first_deliveries(lines), "sales_details"))


# DuckDB SQL stating the same rules over the ``feed_lines`` table.
def _duck_reason(feed: str) -> str:
    fields = FEEDS[feed].fields
    numbers, dates, texts = [], [], []
    for i, f in enumerate(fields):
        v = f"coalesce(_f[{i + 1}], '')"
        if isinstance(f.dataType, (IntegerType, LongType)):
            t = "INTEGER" if isinstance(f.dataType, IntegerType) else "BIGINT"
            numbers.append(f"({v} = '' OR (regexp_full_match({v}, '-?[0-9]+') AND TRY_CAST({v} AS {t}) IS NOT NULL))")
            if f.name in INT_DATES:
                dates.append(f"(length({v}) <> 8 OR try_strptime({v}, '%Y%m%d') IS NOT NULL)")
        elif isinstance(f.dataType, DateType):
            dates.append(f"({v} = '' OR (regexp_full_match({v}, '{DATE_SHAPE}') "
                         f"AND TRY_CAST({v} AS DATE) IS NOT NULL))")
        elif isinstance(f.dataType, TimestampNTZType):
            dates.append(f"({v} = '' OR (regexp_full_match({v}, '{TIMESTAMP_SHAPE}') "
                         f"AND TRY_CAST({v} AS TIMESTAMP) IS NOT NULL))")
        else:
            texts.append(f"length({v}) > {MAX_TEXT_LENGTH}")
    branches = [f"WHEN len(_f) <> {len(fields)} THEN 'field_count'",
                f"WHEN NOT ({' AND '.join(numbers)}) THEN 'bad_number'"]
    if dates:
        branches.append(f"WHEN NOT ({' AND '.join(dates)}) THEN 'bad_date'")
    branches.append(f"WHEN {' OR '.join(texts)} THEN 'too_long'")
    if feed == "sales_details":
        branches.append(f"WHEN TRY_CAST(_f[8] AS BIGINT) * abs(TRY_CAST(_f[9] AS BIGINT)) "
                        f"NOT BETWEEN {-INT_RANGE - 1} AND {INT_RANGE} THEN 'overflow'")
    return "CASE " + " ".join(branches) + " END"


DATA_LINES_SQL = f"""
WITH d AS (
  SELECT file_name, line_no, received_at, line, feed, string_split(body, ',') AS _f FROM (
    SELECT *, regexp_extract(file_name, '^source_crm/([^/]+)/', 1) AS feed,
      CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
    FROM feed_lines WHERE line_no > 1)
  WHERE body <> '' AND feed IN ({', '.join(f"'{f}'" for f in FEEDS)})),
r AS (SELECT *, CASE feed {' '.join(f"WHEN '{f}' THEN {_duck_reason(f)}" for f in FEEDS)} END AS reason FROM d)
"""

FEED_QUARANTINE_SQL = DATA_LINES_SQL + """
SELECT file_name, line_no, received_at, feed, reason, line FROM r WHERE reason IS NOT NULL
"""


def parse_feed_sql(feed: str) -> str:
    """Reference SQL of :func:`parse_feed`."""
    cols = []
    for i, f in enumerate(FEEDS[feed].fields):
        t = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "date": "DATE",
             "timestamp_ntz": "TIMESTAMP"}[f.dataType.simpleString()]
        cols.append(f"CAST(nullif(_f[{i + 1}], '') AS {t}) AS {f.name}")
    return DATA_LINES_SQL + f"""
SELECT file_name, line_no, received_at, {', '.join(cols)} FROM r
WHERE feed = '{feed}' AND reason IS NULL
"""


FEED_FILE_INVENTORY_SQL = DATA_LINES_SQL + """,
files AS (SELECT file_name, count(DISTINCT received_at) AS deliveries, min(received_at) AS first_received
          FROM feed_lines GROUP BY file_name),
first AS (SELECT l.*, f.deliveries, f.first_received FROM feed_lines l JOIN files f
          ON l.file_name = f.file_name AND l.received_at = f.first_received)
SELECT x.file_name, regexp_extract(x.file_name, '^source_crm/([^/]+)/', 1) AS feed,
  TRY_CAST(regexp_extract(x.file_name, '^source_crm/[^/]+/([^/]+)/', 1) AS DATE) AS delivery_date,
  any_value(x.deliveries) AS deliveries, any_value(x.first_received) AS first_received,
  count(*) FILTER (WHERE x.line_no > 1 AND x.line <> '' AND x.line <> chr(13)) AS data_lines,
  count(*) FILTER (WHERE r.reason IS NOT NULL) AS bad_lines,
  bool_and(ends_with(x.line, chr(13))) AS crlf
FROM first x LEFT JOIN r ON x.file_name = r.file_name AND x.line_no = r.line_no AND x.received_at = r.received_at
GROUP BY x.file_name
"""


def delivered_sql(feed: str, name: str) -> str:
    """Reference SQL common table expressions ending in ``name``: the accepted lines of the
    earliest delivery of each ``feed`` file, as raw table rows."""
    first = ("first_lines AS (SELECT l.* FROM feed_lines l JOIN (SELECT file_name, min(received_at) AS m "
             "FROM feed_lines GROUP BY file_name) f ON l.file_name = f.file_name AND l.received_at = f.m), ")
    ctes = DATA_LINES_SQL.strip()[len("WITH "):].replace("FROM feed_lines WHERE line_no > 1",
                                                          "FROM first_lines WHERE line_no > 1")
    return first + ctes + ", " + accepted_sql(feed, name)


def accepted_sql(feed: str, name: str) -> str:
    """Reference SQL common table expression ``name``: accepted lines of ``feed`` among parsed lines ``r``."""
    cols = []
    for i, f in enumerate(FEEDS[feed].fields):
        t = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "date": "DATE",
             "timestamp_ntz": "TIMESTAMP"}[f.dataType.simpleString()]
        cols.append(f"CAST(nullif(_f[{i + 1}], '') AS {t}) AS {f.name}")
    return f"{name} AS (SELECT {', '.join(cols)} FROM r WHERE feed = '{feed}' AND reason IS NULL)"
