"""The start of the next version of a key, without gathering a key's versions in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def with_next_start(df: DataFrame, key: str, start: str, ties: Sequence[str]) -> DataFrame:
    """``df`` with ``next_start``: the ``start`` of the row after it among those of the same ``key``.

    Rows of a key are ordered by ``start``, then by the columns ``ties``, all
    ascending with nulls first; the last one has no next start.  Null keys count
    as one key.

    A window over a whole key would sort it in one task.  Here only a key's
    different starts meet in a window, and these are combined before they move.
    The rows themselves are ordered among those with the same key and start: all
    but the last of them are followed by that start, the last one by the next.
    """
    order = ", ".join(f"r.`{c}` ASC NULLS FIRST" for c in ties)
    return df.sparkSession.sql(
        f"""WITH starts AS (
              SELECT `{key}` AS k, `{start}` AS s, lead(`{start}`) OVER (PARTITION BY `{key}` ORDER BY `{start}` ASC NULLS FIRST) AS later
              FROM (SELECT DISTINCT `{key}`, `{start}` FROM {{rows}}))
            SELECT r.*, CASE WHEN lead(1) OVER (PARTITION BY r.`{key}`, r.`{start}` ORDER BY {order}) IS NULL
                             THEN n.later ELSE r.`{start}` END AS next_start
            FROM {{rows}} r LEFT JOIN starts n ON r.`{key}` <=> n.k AND r.`{start}` <=> n.s""", rows=df)
