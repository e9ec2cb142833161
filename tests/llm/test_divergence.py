"""Words that set sources apart, against reference SQL."""

import random

import numpy as np

from starforge.llm import divergence
from starforge.llm.divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from tests.conftest import data_root
from tests.sql_compare import compare


def test_stored_documents(spark):
    root = data_root("sf0.01")
    assert compare(source_divergence(spark.read.parquet(f"{root}/documents.parquet")), root, SOURCE_DIVERGENCE_SQL) == []


def test_odd_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(divergence, "SHARD_BYTES", 2000)
    monkeypatch.setattr(divergence, "TILE_COUNTS", 50)
    rng = random.Random(1)
    words = ["a", "A", "Über", "über", "straßenbahn", "straßenbahnen", "abcdefgh", "abcdefghi", "abcdefgh1", "it's", "日本", "x_y", "É"]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(30))), rng.choice(["en", "de", None, ""]), rng.choice("abc"))
            for _ in range(600)]
    rows += [(None, None, None), ("", "fr", "a"), (None, "fr", None), ("12 34", "fr", "b"), ("new " * 3000, "en", "long")] + rows[:40]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 AS term", "2 AS documents")
    docs.write.parquet(f"{tmp_path}/documents")
    sql = f"WITH documents AS (FROM read_parquet('{tmp_path}/documents/*.parquet')), " + SOURCE_DIVERGENCE_SQL.strip().removeprefix("WITH ")
    assert compare(source_divergence(docs), str(tmp_path), sql) == []


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()


def test_words_are_sorted_by_their_bytes():
    rng = random.Random(2)
    words = ["".join(rng.choices("ab", k=rng.choice([1, 7, 8, 9, 16, 17, 30]))) for _ in range(3000)] + ["z" * 40] * 5
    data, ends = np.frombuffer("".join(words).encode(), np.uint8), np.cumsum([len(w) for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    order, first = divergence.sort_words(data, starts, ends)
    found = [words[k] for k in order]
    assert found == sorted(words)
    assert first.tolist() == [k for k, w in enumerate(found) if k == 0 or found[k - 1] != w]
