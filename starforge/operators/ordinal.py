"""Gap-free 1..N numbering of a whole table in a given order, without a single task.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the full sort key and sorted within
each partition; a row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper 31 bits, position
in the lower 33).  The partitioned rows are stored in the shared folder,
because range bounds are sampled and a recomputation could place rows
differently.  The row count of each partition (one number per partition, so
bounded by the partition count, not by the data) is collected, and a running
sum over it becomes a literal array of offsets in the final projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starforge.session import pin

_POSITION_BITS = 33


@dataclass
class Numbered:
    """A numbered table and its row count (known from the numbering itself)."""

    df: DataFrame
    rows: int


def number_rows(df: DataFrame, key_name: str, ascending: Sequence[str],
                num_partitions: int | None = None) -> Numbered:
    """``df`` with ``key_name`` (bigint, first column) numbering its rows 1..N.

    Rows are ordered by the ``ascending`` SQL expressions, each ascending with
    nulls first (a struct of them compares field by field in exactly that way).
    Give a total order on distinct rows (end with every column as a
    tie-break): fully equal rows are interchangeable, so which one gets which
    number does not matter.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = ", ".join(f"`{c}`" for c in df.columns)
    order = ", ".join(ascending)
    mask = (1 << _POSITION_BITS) - 1
    pinned = pin(spark.sql(
        f"""SELECT {cols},
              shiftright(_id, {_POSITION_BITS}) AS _part, _id & {mask} AS _pos
            FROM (SELECT *, monotonically_increasing_id() AS _id FROM (
                    SELECT /*+ REPARTITION_BY_RANGE({n}, _order) */ *, struct({order}) AS _order
                    FROM {{df}} SORT BY _order))""", df=df), "numbered")

    counts = dict(pinned.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(part, 0)
    offset_array = "array(" + ", ".join(f"{o}L" for o in offsets) + ")" if offsets else "array(0L)"
    numbered = spark.sql(
        f"""SELECT CAST(element_at({offset_array}, CAST(_part AS INT) + 1) + _pos + 1 AS BIGINT)
              AS `{key_name}`, {cols} FROM {{pinned}}""", pinned=pinned)
    return Numbered(numbered, total)


def rank_with_running_sum(df: DataFrame, rank_name: str, ascending: Sequence[str],
                          measure: str, running_name: str) -> tuple[DataFrame, int, int | float]:
    """Rows ranked 1..N in ``ascending`` order plus the running sum of ``measure`` up to each row.

    Same layout as :func:`number_rows`: range partitions stored in the shared folder,
    per-partition counts and sums collected (one pair per partition), and a
    running sum within each partition by a window over that partition alone.
    Returns the ranked rows, N and the grand total of ``measure``.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = ", ".join(f"`{c}`" for c in df.columns)
    mask = (1 << _POSITION_BITS) - 1
    pinned = pin(spark.sql(
        f"""SELECT {cols},
              shiftright(_id, {_POSITION_BITS}) AS _part, _id & {mask} AS _pos
            FROM (SELECT *, monotonically_increasing_id() AS _id FROM (
                    SELECT /*+ REPARTITION_BY_RANGE({n}, _order) */ *, struct({', '.join(ascending)}) AS _order
                    FROM {{df}} SORT BY _order))""", df=df), "numbered")
    stats = {r[0]: (r[1], r[2] or 0) for r in spark.sql(
        f"SELECT _part, count(1), sum({measure}) FROM {{pinned}} GROUP BY _part", pinned=pinned).collect()}
    row_offsets, sum_offsets, rows, total = [], [], 0, 0
    for part in range(max(stats, default=-1) + 1):
        row_offsets.append(rows)
        sum_offsets.append(total)
        cnt, s = stats.get(part, (0, 0))
        rows, total = rows + cnt, total + s
    ranked = spark.sql(
        f"""SELECT CAST(element_at({_sql_array(row_offsets)}, CAST(_part AS INT) + 1) + _pos + 1 AS BIGINT)
                AS `{rank_name}`,
              element_at({_sql_array(sum_offsets)}, CAST(_part AS INT) + 1)
                + sum({measure}) OVER (PARTITION BY _part ORDER BY _pos
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS `{running_name}`,
              {cols}
            FROM {{pinned}}""", pinned=pinned)
    return ranked, rows, total


def _sql_array(values: list) -> str:
    """A SQL array literal of per-partition numbers (one element per partition)."""
    if not values:
        return "array(0L)"
    return "array(" + ", ".join(repr(v) if isinstance(v, float) else f"{v}L" for v in values) + ")"
