"""Stored tables split into hash buckets, of which a merge rewrites only those it touches.

A bucket is a Spark partition folder (``bucket_of_<count>=<n>``).  Every commit is
one version of the table that holds just the buckets it wrote; a bucket's rows are
those in the newest version that has it.  Readers see a merge whole or not at all,
and the files of untouched buckets stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from starforge.session import pin
from starforge.sources.storage import VersionedTable

BUCKETS = 32


class BucketedTable(VersionedTable):
    """``buckets`` should grow with the table, to some hundred MB in each; a stored table keeps its number."""

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = BUCKETS):
        super().__init__(spark, path)
        self.key, self.buckets = key, buckets

    def folders(self) -> dict[int, str]:
        """The current folder of each bucket that has rows."""
        found = {}
        for version in self.versions():
            path = self.version_path(version)
            for status in self._fs.listStatus(self._Path(path)):
                name = status.getPath().getName()
                if name.startswith("bucket_of_"):
                    count, number = name.removeprefix("bucket_of_").split("=")
                    self.buckets = int(count)
                    found[int(number)] = f"{path}/{name}"
        return found

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """The current rows (of these buckets, if given), or None when nothing is stored."""
        folders = self.folders()
        chosen = [folders[b] for b in (sorted(folders) if buckets is None else buckets) if b in folders]
        if chosen:
            return self.spark.read.parquet(*chosen)
        return self.spark.read.parquet(next(iter(folders.values()))).limit(0) if folders else None

    def write(self, df: DataFrame, partition_by: None = None) -> int:
        """Write ``df`` as new rows of all buckets it has rows for."""
        column = f"bucket_of_{self.buckets}"
        placed = df.selectExpr("*", f"{self._bucket()} AS {column}")
        return super().write(placed.repartition(column), [column])

    def _bucket(self) -> str:
        return f"CAST(pmod(xxhash64(`{self.key}`), {self.buckets}) AS INT)"

    def merge(self, incoming: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Replace the stored rows of each bucket that ``incoming`` has keys for; returns these buckets.

        ``combine`` gets the stored rows of those buckets and the incoming ones.  It
        must leave rows in every bucket, as upserts do.
        """
        self.folders()
        incoming = pin(incoming, "incoming")
        touched = [r[0] for r in incoming.selectExpr(f"{self._bucket()} AS bucket").distinct().orderBy("bucket").collect()]
        if touched:
            self.write(combine(self.read(touched), incoming))
        return touched
