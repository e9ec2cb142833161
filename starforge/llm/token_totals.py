"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A document that appears adds its tokens to a total, one that goes takes them
back, and one whose text, labels or count changed does both.  Each batch of
changes is summed by key and committed once under its own name, so a repeated
batch changes nothing; totals are the sum of all committed batches.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starforge.llm.tokens import token_ids
from starforge.llm.words import add_columns
from starforge.sources.storage import read_batches, write_once

KEYS = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, tokenizer_path: str, version: str, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``tokenizer`` (the version's name) and ``tokens`` of each whole text; a null text has none."""
    def count(column: pa.Array) -> list[pa.Array]:
        return [pa.array([version] * len(column), pa.string()),
                pa.array([len(ids) // 4 for ids in token_ids(column, tokenizer_path)], pa.int64())]

    return add_columns(docs, text, "tokenizer string, tokens long", count, keep)


def signed_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Rows (keys, docs, tokens) that turn the totals of ``before`` into those of ``after``.

    Both hold one row per document with the keys and ``tokens``.  No matching by
    document is needed: what stayed the same cancels out in the sums.
    """
    new = after.selectExpr(*KEYS, "1L AS docs", "tokens")
    return new if before is None else new.unionByName(before.selectExpr(*KEYS, "-1L AS docs", "-tokens AS tokens"))


def commit_batch(changes: DataFrame, path: str, batch: str) -> None:
    """Add the summed ``changes`` to the totals in folder ``path``, unless batch ``batch`` is already there."""
    summed = changes.groupBy(*KEYS).agg({"docs": "sum", "tokens": "sum"}).selectExpr(
        *KEYS, "`sum(docs)` AS docs", "`sum(tokens)` AS tokens").where("docs <> 0 OR tokens <> 0")
    write_once(summed, f"{path.rstrip('/')}/batch={batch}")


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """Current totals: the keys (null where a document has none), ``docs`` and ``tokens``; empty before any batch."""
    batches = read_batches(spark, path)
    if batches is None:
        return spark.createDataFrame([], "source string, lang string, tokenizer string, docs long, tokens long")
    return spark.sql("""SELECT source, lang, tokenizer, sum(docs) AS docs, sum(tokens) AS tokens FROM {b}
                        GROUP BY source, lang, tokenizer HAVING sum(docs) <> 0 OR sum(tokens) <> 0""", b=batches)
