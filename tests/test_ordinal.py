"""Distributed numbering equals a global row_number, whatever the partitioning."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.operators.ordinal import number_rows, rank_with_running_sum


def rows(n=500, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        a = rnd.choice([None, 1, 2, 3, 2])           # many ties and nulls
        b = rnd.choice([None, "x", "y", "X", "é"])
        out.append((a, b, i))
    return out


def test_number_rows_matches_global_window(spark):
    df = spark.createDataFrame(rows(), "a int, b string, c int").repartition(5)
    got = number_rows(df, "k", ["a", "b", "c"], num_partitions=4)
    expected = df.withColumn("k", F.row_number().over(
        Window.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(), "c")))
    assert got.rows == 500
    assert sorted(tuple(r) for r in got.df.select("k", "a", "b", "c").collect()) == \
        sorted(tuple(r) for r in expected.select("k", "a", "b", "c").collect())


def test_number_rows_of_empty_input(spark):
    got = number_rows(spark.createDataFrame([], "a int"), "k", ["a"])
    assert got.rows == 0 and got.df.collect() == []


def test_rank_with_running_sum(spark):
    data = [(i, (i * 37) % 11 - 3) for i in range(200)]
    df = spark.createDataFrame(data, "id int, v int").repartition(3)
    ranked, n, total = rank_with_running_sum(df, "r", ["-v", "id"], "v", "run")
    ordered = sorted(data, key=lambda t: (-t[1], t[0]))
    running, expected = 0, {}
    for rank, (i, v) in enumerate(ordered, start=1):
        running += v
        expected[i] = (rank, running)
    assert n == 200 and total == sum(v for _, v in data)
    assert {r.id: (r.r, r.run) for r in ranked.collect()} == expected
