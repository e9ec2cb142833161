"""Hard negatives against scoring every row for every anchor."""

import math

import numpy as np

from starforge.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, every, positives=5, negatives=3):
    usable = [(i, [math.floor(256 * float(x)) for x in v], k) for i, v, k in rows
              if i is not None and v is not None and k is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, k in usable:
        if i % every:
            continue
        score = lambda w: sum(a * b for a, b in zip(v, w))
        ranked = sorted((-score(w), j, m) for j, w, m in usable if j != i)
        for p, j in [(-s, j) for s, j, m in ranked if m == k][:positives]:
            near = [(-s, n) for s, n, m in ranked if m != k and 50 * p <= -100 * s <= 95 * p][:negatives]
            out += [(i, j, rank, n, p, s) for rank, (s, n) in enumerate(near, 1)]
    return sorted(out)


def test_all_anchors(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 40))
    rows = [(i, np.round(centres[i % 12] + rng.normal(size=40), 1).astype(np.float32).tolist(), i % 5) for i in range(900)]
    odd = [(900, None, 1), (901, [0.0] * 40, 1), (905, [float("nan")] * 40, 1), (910, [None] + [1.0] * 39, 1), (915, [], 2),
           (920, rows[0][1], None), (925, rows[0][1][:7], 0), (None, rows[0][1], 0), (930, rows[3][1], 4), (931, rows[3][1], 4)]
    table = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 AS score").repartition(3)
    expected = brute_force(rows + odd, 5)
    assert len(expected) > 1000
    for components in (1 << 20, 2500):
        found = hn.hard_negatives(table, "vec_id % 5 = 0", pass_components=components)
        assert sorted(tuple(r) for r in found.collect()) == expected


def test_repeated_rows_take_a_place_each(spark):
    rows = [(0, [4.0], 1), (0, [4.0], 1), (1, [4.0], 1), (1, [4.0], 1), (2, [3.0], 2), (2, [3.0], 2), (3, [3.5], 2)]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id = 0", positives=1, negatives=2)
    assert [tuple(r)[:4] for r in found.orderBy("rank").collect()] == [(0, 1, 1, 3), (0, 1, 2, 2)]


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(empty, "true").isEmpty()
    assert hn.hard_negatives(spark.createDataFrame([(1, [1.0], 1)], SCHEMA), "false").isEmpty()


def test_the_scan_drops_rows_early():
    rng = np.random.default_rng(6)
    rows = rng.integers(-50, 50, size=(4000, 64))
    rows[:, :8] *= 20
    block, seen = hn.Block(np.arange(4000), np.zeros(4000, int), np.ascontiguousarray(rows.T)), []

    def keep(least, most):
        seen.append(len(least))
        return most >= hn._kth(least, 5)

    found, score = block.scan(rows[0], np.arange(4000), keep)
    exact = rows @ rows[0]
    assert set(np.argsort(-exact)[:5]) <= set(found) and (exact[found] == score).all() and seen[-1] < 200
