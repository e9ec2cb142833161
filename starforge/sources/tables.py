"""Typed source tables stored as Parquet, one folder or file per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.schemas import BRONZE, FEED_LINES


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: named columns in schema order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the six typed CRM/ERP tables (or ``feed_lines``) with its declared schema."""
    schema = FEED_LINES if name == "feed_lines" else BRONZE[name]
    return conform(spark.read.parquet(table_path(root, name)), schema)


def read_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in BRONZE}
