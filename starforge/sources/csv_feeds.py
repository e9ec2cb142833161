"""CSV feeds of the source systems: one header line, comma-separated, unquoted fields.

Fields bind by position to a declared schema (the header is skipped unread), an
empty field is null, text is kept exactly as sent (no trimming, quote marks
included), and any line that does not fit the schema fails the load instead of
being skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from starforge.schemas import MAX_TEXT_LENGTH

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": "",
    "mode": "FAILFAST",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd[ HH:mm:ss[.SSSSSSSSS]]",
    "encoding": "UTF-8",
}


def read_feed(spark: SparkSession, path: str, schema: StructType, max_text: int = MAX_TEXT_LENGTH) -> DataFrame:
    """A CSV feed typed by ``schema``; reading it fails on a malformed line or over-long text.

    Parsing is lazy: the failure surfaces when the rows are written.  The width
    check is a built-in ``raise_error`` so it runs inside generated code.
    """
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    return enforce_text_width(df, schema, max_text)


def enforce_text_width(df: DataFrame, schema: StructType, max_text: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Fail the job on any text value longer than ``max_text`` characters."""
    cols = []
    for f in schema.fields:
        c = f"`{f.name}`"
        if isinstance(f.dataType, StringType):
            cols.append(f"CASE WHEN char_length({c}) > {max_text} THEN CAST(raise_error(concat("
                        f"'text longer than {max_text} characters in {f.name}: ', {c})) AS STRING) "
                        f"ELSE {c} END AS {c}")
        else:
            cols.append(c)
    return df.selectExpr(*cols)
