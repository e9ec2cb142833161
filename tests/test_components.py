"""Connected components: long chains, odd edges, and few rounds."""

import random

from starforge.operators import components


def test_a_shuffled_chain_is_one_component_after_few_rounds(spark, monkeypatch):
    rounds = []
    step = components._larger_neighbours_to_minimum
    monkeypatch.setattr(components, "_larger_neighbours_to_minimum", lambda e: rounds.append(1) or step(e))
    ids = list(range(1000))
    random.Random(1).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "x long, y long")
    found = components.connected_components(edges).collect()
    assert sorted(r.node for r in found) == list(range(1000)) and {r.component for r in found} == {0}
    assert len(rounds) <= 12


def test_separate_groups_repeats_and_nulls(spark):
    edges = [("b", "a"), ("a", "b"), ("c", "b"), ("x", "x"), ("y", None), (None, None), ("q", "p")]
    found = components.connected_components(spark.createDataFrame(edges, "x string, y string")).collect()
    assert sorted(map(tuple, found)) == [("a", "a"), ("b", "a"), ("c", "a"), ("p", "p"), ("q", "p")]
    assert components.connected_components(spark.createDataFrame([], "x long, y long")).isEmpty()
