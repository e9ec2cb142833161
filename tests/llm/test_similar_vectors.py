"""Groups of similar vectors against all pairs in double precision."""

import numpy as np

from starforge.llm.similar_vectors import linked_mask, similar_vectors


def test_groups_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 24))
    rows = [(i, (centres[i % 30] + rng.normal(size=24) * rng.choice([0, 0.1, 0.2, 0.25])).astype(np.float32).tolist(), i % 3)
            for i in range(600)]
    odd = [(600, None, 1), (601, [0.0] * 24, 1), (602, [float("nan")] * 24, 1), (603, [float("inf")] + [1.0] * 23, 1),
           (604, [None] + [1.0] * 23, 1), (605, [], 1), (606, rows[0][1], None), (607, rows[0][1][:5], 0),
           (608, [x * 1000 for x in rows[0][1]], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 AS copies")
    usable = rows + odd[7:]
    links = {i: [] for i, _, _ in rows + odd}
    for i, x, k in usable:
        for j, y, m in usable:
            if i != j and k == m and len(x) == len(y) and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                links[i].append(j)
    root = {i: i for i in links}
    while True:
        new = {i: min([root[i], *(root[j] for j in links[i])]) for i in root}
        if new == root:
            break
        root = new
    assert sum(map(len, links.values())) > 1000
    for tile in (64, 2048):
        found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(table, tile=tile).collect()}
        assert found == {i: (len(links[i]), root[i], root[i] == i) for i in links}


def test_the_error_bound_loses_no_pair():
    rng = np.random.default_rng(1)
    for d in (1, 3, 64, 1500):
        x = rng.normal(size=(200, d)) * rng.lognormal(size=(200, 1), sigma=5)
        y = x + rng.normal(size=(200, d)) * 0.14 * np.linalg.norm(x, axis=1)[:, None] / d**0.5 * 1.4
        exact = (x / np.linalg.norm(x, axis=1)[:, None]) @ (y / np.linalg.norm(y, axis=1)[:, None]).T
        clear = abs(exact - 0.98) > 1e-12
        assert (linked_mask(x, y, 0.98) == (exact >= 0.98))[clear].all()


def test_no_vectors(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).isEmpty()
