"""Groups of near-duplicate vectors by int8 tile products with error bounds.

Equal vectors of one label are one class with a number of copies.  The classes
of a label are dealt into tiles, and each pair of tiles is one task group.  In
it every vector becomes 8-bit codes, a scale and the length of what rounding
left over; the product of the codes then lies within a known distance of the
exact cosine.  Only pairs that could reach the threshold are computed in double
precision.  A group returns the number of links of each vector and a spanning
forest of the links, never the pairs themselves, so its output stays in
proportion to its vectors even when all of them are linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.operators.components import connected_components
from starforge.session import pin

TILE = 2048
# Products of this many 8-bit codes are exact in single precision.
EXACT_CODES = 1024


def _quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of unit vectors, their scales, and the lengths of the rounding errors."""
    scale = np.abs(unit).max(axis=1, initial=0) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def linked_mask(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``x`` and ``y``, non-zero finite vectors, have a cosine of ``threshold`` or more.

    With x = x' + e and y = y' + f, where x' and y' are the coded vectors,
    x.y - x'.y' = e.y' + x.f, which is at most |e| |y'| + |f| for unit vectors.
    """
    x, y = x / np.linalg.norm(x, axis=1)[:, None], y / np.linalg.norm(y, axis=1)[:, None]
    (p, sp, ep), (q, sq, eq) = _quantise(x), _quantise(y)
    product = np.zeros((len(x), len(y)), np.float32)
    for k in range(0, x.shape[1], EXACT_CODES):
        product += p[:, k:k + EXACT_CODES].astype(np.float32) @ q[:, k:k + EXACT_CODES].astype(np.float32).T
    most = product * sp[:, None].astype(np.float32) * sq[None, :].astype(np.float32)
    # |y'| is at most 1 + |f|; the last term covers single precision.
    most += (ep[:, None] + eq[None, :] + ep[:, None] * eq[None, :] + 1e-5).astype(np.float32)
    i, j = np.nonzero(most >= threshold)
    linked = np.zeros(most.shape, bool)
    for k in range(0, len(i), 1 << 16):
        a, b = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
        linked[a, b] = np.einsum("nd,nd->n", x[a], y[b]) >= threshold
    return linked


def _roots(i: np.ndarray, j: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each id the smallest id that it reaches over the links (i, j)."""
    root = ids.copy()
    while True:
        least = root.copy()
        np.minimum.at(least, i, root[j])
        np.minimum.at(least, j, root[i])
        if np.array_equal(least, root):
            return root
        root = least


def _tile_links(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        side, low, high = table["tile"].to_numpy(), table["low"][0].as_py(), table["high"][0].as_py()
        vectors = table["embedding"].combine_chunks()
        vectors = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
        a, b = np.flatnonzero(side == low), np.flatnonzero(side == high)
        linked = linked_mask(vectors[a], vectors[b], threshold) if len(a) and len(b) else np.zeros((len(a), len(b)), bool)
        links = np.zeros(len(ids), np.int64)
        if low == high:
            np.fill_diagonal(linked, False)
        else:
            np.add.at(links, b, copies[a] @ linked)
        np.add.at(links, a, linked @ copies[b])
        i, j = np.nonzero(linked)
        root = _roots(a[i], b[j], ids)
        some = links > 0
        return pa.table({"vec_id": ids[some], "links": links[some], "root": root[some]})
    return run


def similar_vectors(vectors: DataFrame, threshold: float = 0.98, tile: int = TILE) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and
    ``label``.  Two vectors are linked when their labels are equal and not null,
    they have as many components, and their cosine is ``threshold`` or more.
    ``n_links`` counts the other rows that a row is linked with, ``component_id``
    is the smallest id reachable by links and ``kept`` marks the row that has it.
    A vector that is null, empty, zero or holds a null or non-finite component
    is linked with nothing, and so is a row without an id.
    """
    spark = vectors.sparkSession
    rows = spark.sql(
        """SELECT CAST(vec_id AS BIGINT) AS vec_id, label, CAST(embedding AS ARRAY<DOUBLE>) AS embedding,
             coalesce(vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> coalesce(x <> 0, false))
                      AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')),
                      false) AS usable
           FROM {v}""", v=vectors)
    classes = pin(spark.sql("""SELECT label, embedding, min(vec_id) AS class_id, count(1) AS copies FROM {r}
                           WHERE usable GROUP BY label, embedding""", r=rows), "classes")
    tiles = spark.sql(
        f"""WITH sized AS (SELECT label AS l, size(embedding) AS d, CAST(ceil(count(1) / {tile}) AS INT) AS tiles
                           FROM {{c}} GROUP BY label, size(embedding)),
                 dealt AS (SELECT c.*, s.d, s.tiles, CAST(pmod(xxhash64(class_id), tiles) AS INT) AS tile FROM {{c}} c
                           JOIN sized s ON c.label = s.l AND size(c.embedding) = s.d)
            SELECT label, d, class_id AS vec_id, copies, embedding, tile,
                   least(tile, other) AS low, greatest(tile, other) AS high
            FROM (SELECT *, explode(sequence(0, tiles - 1)) AS other FROM dealt)""", c=classes)
    found = pin(tiles.groupBy("label", "d", "low", "high").applyInArrow(
        _tile_links(threshold), "vec_id long, links long, root long"), "links")
    groups = connected_components(found.select("vec_id", "root"))
    return spark.sql(
        """WITH links AS (SELECT vec_id, sum(links) AS links FROM {f} GROUP BY vec_id),
                done AS (SELECT c.label, c.embedding, c.class_id, c.copies - 1 + coalesce(l.links, 0) AS n_links,
                                coalesce(g.component, c.class_id) AS component_id
                         FROM {c} c LEFT JOIN links l ON c.class_id = l.vec_id LEFT JOIN {g} g ON c.class_id = g.node)
           SELECT r.vec_id, coalesce(d.n_links, 0L) AS n_links, coalesce(d.component_id, r.vec_id) AS component_id,
                  coalesce(r.vec_id = coalesce(d.component_id, r.vec_id), true) AS kept
           FROM {r} r LEFT JOIN done d ON r.usable AND r.label = d.label AND r.embedding = d.embedding""",
        f=found, c=classes, g=groups, r=rows)
