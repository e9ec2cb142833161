"""Keep one whole row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def latest_per_key(df: DataFrame, key: str, date_col: str,
                   tie_cols: Sequence[str] | None = None) -> DataFrame:
    """The newest row per non-null ``key`` by ``date_col``; a null date loses to any date.

    Ties go to the row whose ``tie_cols`` (default: every other column in table
    order) sort first ascending, nulls first, strings in code-point order, so the
    winner does not depend on partitioning or row order.

    Planned as an aggregate (``min`` over a struct whose field order is the
    ranking) rather than a window: the partial aggregate runs before the
    shuffle, so a key holding a large share of the rows is reduced to one
    candidate per input partition before it moves.
    """
    others = [c for c in df.columns if c != key]
    ties = list(tie_cols) if tie_cols is not None else others
    rank = ", ".join(
        [f"`{date_col}` IS NULL AS _null_date", f"-unix_date(`{date_col}`) AS _newest_first"]
        + [f"`{c}` AS _t{i}" for i, c in enumerate(ties)]
        + ["struct(" + ", ".join(f"`{c}`" for c in others) + ") AS _row"]
    )
    picked = ", ".join(f"`{c}`" if c == key else f"_best._row.`{c}` AS `{c}`" for c in df.columns)
    return df.sparkSession.sql(
        f"""SELECT {picked} FROM (
              SELECT `{key}`, min(struct({rank})) AS _best FROM {{df}}
              WHERE `{key}` IS NOT NULL GROUP BY `{key}`)""", df=df)
