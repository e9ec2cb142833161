"""Versioned Parquet tables on any Hadoop-compatible file system.

A table is a folder of numbered versions (``v=000001``, ...).  A version is
written apart and becomes visible only when Spark's job commit has written its
``_SUCCESS`` marker, so readers never see a partly written table, a failed
write leaves the previous version readable, and a rerun after a stop simply
writes the next version.  Nothing is ever deleted here.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark._jvm
        self._root = jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._Path = jvm.org.apache.hadoop.fs.Path

    def _numbers(self, committed: bool) -> list[int]:
        if not self._fs.exists(self._root):
            return []
        out = []
        for status in self._fs.listStatus(self._root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                if not committed or self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                    out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return self._numbers(committed=True)

    def version_path(self, version: int) -> str:
        return f"{self.path}/{_PREFIX}{version:06d}"

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """A committed version (default: the latest), or None when there is none."""
        v = self.latest() if version is None else version
        return None if v is None else self.spark.read.parquet(self.version_path(v))

    def read_all(self) -> DataFrame | None:
        """The rows of all committed versions, for tables whose versions only add rows."""
        paths = [self.version_path(v) for v in self.versions()]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and return its number once committed."""
        started = self._numbers(committed=False)
        version = (started[-1] if started else 0) + 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(version))
        return version


# -- write-once tables ----------------------------------------------------------------------
#
# A write-once table is a folder whose data lives in one committed attempt
# (``attempt=<id>/`` with Spark's ``_SUCCESS`` marker).  Writing when a committed
# attempt exists does nothing, so a replayed or resumed step is idempotent; an
# attempt that failed part way stays uncommitted and is ignored by readers.
# Nothing is overwritten or deleted.

def _hadoop(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that Spark has finished writing."""
    root, fs = _hadoop(spark, path)
    if not fs.exists(root):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(root)
                  if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """The committed attempt folder of a write-once table, or None."""
    root, fs = _hadoop(spark, path)
    if not fs.exists(root):
        return None
    done = sorted(s.getPath().toString() for s in fs.listStatus(root)
                  if s.isDirectory() and s.getPath().getName().startswith("attempt=")
                  and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    return done[0] if done else None


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the table at ``path`` unless a committed attempt exists; returns its folder."""
    existing = committed_attempt(df.sparkSession, path)
    if existing:
        return existing
    target = f"{path.rstrip('/')}/attempt={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def batch_names(spark: SparkSession, path: str) -> list[str]:
    """Names of all batches in a batch-keyed folder, finished or not."""
    root, fs = _hadoop(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []
    return [n.removeprefix("batch=") for n in names if n.startswith("batch=")]


def read_batches(spark: SparkSession, path: str, names: Iterable[str | int] | None = None) -> DataFrame | None:
    """Committed batches of a batch-keyed folder (``batch=<n>/attempt=<id>/``), with ``batch``.

    Given ``names``, only those batches are looked up, however many there are.
    """
    path = path.rstrip("/")
    found = [committed_attempt(spark, f"{path}/batch={n}") for n in (batch_names(spark, path) if names is None else names)]
    folders = [f for f in found if f]
    if not folders:
        return None
    return spark.read.option("basePath", path).parquet(*folders).drop("attempt")
