"""Next starts of versions, against a plain loop and with one key that holds most rows."""

from itertools import groupby

from starforge.operators.succession import with_next_start


def expected(rows):
    first = lambda v: (v is not None, v or 0)
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", first(r[1]), first(r[2])))
    found = []
    for _, group in groupby(order, key=lambda r: r[0]):
        group = list(group)
        found += [(*row, after[1]) for row, after in zip(group, group[1:] + [(None, None, None)])]
    return sorted(found, key=str)


def test_ties_nulls_and_repeated_rows(spark):
    rows = [("a", 3, 1), ("a", 1, 2), ("a", 1, 2), ("a", 1, 1), ("a", None, 5), ("a", None, None), ("b", 7, 1),
            (None, 2, 1), (None, 4, 1), (None, None, 1), ("", 1, 1)]
    df = spark.createDataFrame(rows, "k string, s int, id int")
    assert sorted((tuple(r) for r in with_next_start(df, "k", "s", ["id"]).collect()), key=str) == expected(rows)
    assert with_next_start(df.where("false"), "k", "s", ["id"]).isEmpty()


def test_one_large_key_is_spread_over_tasks(spark):
    df = spark.range(4000).selectExpr("if(id % 3 = 0, id, 0) AS k", "id % 500 AS s", "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = with_next_start(df, "k", "s", ["id"]).where("k = 0").selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) > 4 and max(r["count"] for r in found) < 1500
