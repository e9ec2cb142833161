"""Hard negatives for contrastive training, by a vertical scan of the vectors.

A task turns its vectors into columns, one for each dimension.  An anchor reads
them in the order of its own largest components.  After every few columns the
least and the most that the remaining ones could still add bound each
candidate's score, and candidates that can no longer matter leave the anchor's
bitmap; what is left at the end has its exact score.

The first scan finds each anchor's best positives, whose scores give windows for
its negatives; the second finds the best negatives in those windows.  The anchors
are scanned in passes of bounded size, each over all vectors as they are stored:
vectors are never shuffled, and a task returns only its best few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.session import pin

# Anchor components sent to every task at once; more anchors take more passes.
PASS_COMPONENTS = 2 << 20
BLOCK_ROWS = 16384
# Columns read before the first look at the bounds; every further step reads twice as many.
FIRST_COLUMNS = 8

_NONE = np.iinfo(np.int64).min


class Block:
    """Rows of vectors as columns of whole numbers."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, columns: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, columns
        self.low, self.high = columns.min(axis=1), columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep) -> tuple[np.ndarray, np.ndarray]:
        """The rows (of those given) that ``keep`` leaves, and their exact inner products with ``anchor``.

        ``keep`` gets the least and the greatest possible score of each row left.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        # What the columns from each place on can still add, at least and at most.
        rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], [[0], [0]]], axis=1)
        score, at, step = np.zeros(len(rows), np.int64), 0, FIRST_COLUMNS
        while len(rows) and at < len(order):
            read = order[at:at + step]
            for column in read:
                score += anchor[column] * self.columns[column][rows]
            at, step = at + len(read), 2 * step
            left = keep(score + rest[0, at], score + rest[1, at])
            rows, score = rows[left], score[left]
        return rows, score


def _kth(values: np.ndarray, k: int) -> int:
    """The ``k``-th largest value, or the least possible number if there are fewer."""
    return np.partition(values, -k)[-k] if len(values) >= k else _NONE


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` of (score, id) rows: larger scores first, equal ones by id."""
    return found[np.lexsort((found[:, 1], -found[:, 0]))[:k]]


class Positives:
    """Each anchor's best rows of its own label."""

    columns = "anchor_id long, score long, vec_id long"

    def __init__(self, anchors: list[tuple], most: int):
        self.anchors, self.most = anchors, most

    def start(self) -> list[np.ndarray]:
        return [np.zeros((0, 2), np.int64)] * len(self.anchors)

    def add(self, block: Block, found: list[np.ndarray]) -> None:
        for k, (anchor_id, label, vector, *_) in enumerate(self.anchors):
            known = _kth(found[k][:, 0], self.most)
            rows, score = block.scan(vector, np.flatnonzero((block.labels == label) & (block.ids != anchor_id)),
                                     lambda least, most: most >= max(known, _kth(least, self.most)))
            found[k] = _best(np.concatenate([found[k], np.stack([score, block.ids[rows]], axis=1)]), self.most)

    def rows(self, found: list[np.ndarray]) -> np.ndarray:
        return np.concatenate([np.zeros((0, 3), np.int64), *[np.insert(f, 0, a[0], axis=1) for a, f in zip(self.anchors, found)]])


class Negatives:
    """For each window of an anchor's scores, its best rows of other labels."""

    columns = "anchor_id long, place long, score long, vec_id long"

    def __init__(self, anchors: list[tuple], most: int):
        self.anchors, self.most = anchors, most

    def start(self) -> list[list[np.ndarray]]:
        return [[np.zeros((0, 2), np.int64)] * len(a[3]) for a in self.anchors]

    def add(self, block: Block, found: list[list[np.ndarray]]) -> None:
        for k, (_, label, vector, windows) in enumerate(self.anchors):
            known = [_kth(f[:, 0], self.most) for f in found[k]]

            def keep(least, most):
                left = np.zeros(len(least), bool)
                for (low, high), best in zip(windows, known):
                    surely = _kth(least[(least >= low) & (most <= high)], self.most)
                    left |= (most >= max(low, best, surely)) & (least <= high)
                return left

            if windows:
                rows, score = block.scan(vector, np.flatnonzero(block.labels != label), keep)
                for w, (low, high) in enumerate(windows):
                    inside = (score >= low) & (score <= high)
                    found[k][w] = _best(np.concatenate([found[k][w], np.stack([score, block.ids[rows]], axis=1)[inside]]), self.most)

    def rows(self, found: list[list[np.ndarray]]) -> np.ndarray:
        return np.concatenate([np.zeros((0, 4), np.int64), *[
            np.insert(f, [0, 0], [a[0], w], axis=1) for a, each in zip(self.anchors, found) for w, f in enumerate(each)]])


def _whole_numbers(column: pa.Array, scale: int, dimensions: int) -> np.ndarray:
    """Vectors as rows of ``floor(scale * x)``; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    out = np.zeros((len(column), dimensions), np.int64)
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _blocks(batches: Iterator[pa.RecordBatch], scale: int, dimensions: int) -> Iterator[Block]:
    """Batches put together into blocks of about ``BLOCK_ROWS`` rows."""
    held = []
    for batch in batches:
        held += [batch] if batch.num_rows else []
        if sum(b.num_rows for b in held) >= BLOCK_ROWS:
            yield _block(held, scale, dimensions)
            held = []
    if held:
        yield _block(held, scale, dimensions)


def _block(batches: list[pa.RecordBatch], scale: int, dimensions: int) -> Block:
    rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    columns = np.ascontiguousarray(_whole_numbers(rows.column(2), scale, dimensions).T)
    return Block(rows.column(0).to_numpy(), rows.column(1).to_numpy(), columns)


def _scan(vectors: DataFrame, wanted: Positives | Negatives, scale: int, dimensions: int) -> DataFrame:
    """One scan of all vectors for the anchors of ``wanted``; each task returns what it found best."""
    names = [c.split()[0] for c in wanted.columns.split(", ")]

    def run(batches):
        found = wanted.start()
        for block in _blocks(batches, scale, dimensions):
            wanted.add(block, found)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in wanted.rows(found).T], names=names)
    return vectors.mapInArrow(run, wanted.columns)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                   most_percent: int = 95, scale: int = 256, pass_components: int = PASS_COMPONENTS) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` (a whole number) and ``embedding``;
    ``anchors`` is the SQL condition on them that anchors meet.  A score is the
    inner product of two vectors whose components are ``floor(scale * x)``, so it
    is exact as long as it fits a long; missing last components count as 0.  Equal
    scores are ordered by ``vec_id``.

    An anchor's positives are its best other rows of the same label.  For each of
    them the best rows of other labels are returned whose score is from
    ``least_percent`` to ``most_percent`` of the positive's.  Rows without an id, a
    label or a vector, or with a null or non-finite component, take no part.
    Repeated rows each take a place among positives and negatives, but of anchors
    with one id only the one with the least label and vector counts, and rows with
    its id are not its positives.
    """
    spark = vectors.sparkSession
    usable = spark.sql(
        """SELECT vec_id, label, embedding FROM (SELECT CAST(vec_id AS BIGINT) AS vec_id, CAST(label AS BIGINT) AS label,
             CAST(embedding AS ARRAY<DOUBLE>) AS embedding FROM {v})
           WHERE vec_id IS NOT NULL AND label IS NOT NULL
             AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))""", v=vectors)
    chosen = pin(spark.sql("""SELECT vec_id, best.label, best.embedding FROM (
                                SELECT vec_id, min(struct(label, embedding)) AS best FROM {u} GROUP BY vec_id)""",
                           u=usable.where(anchors)), "anchors")
    count, dimensions = spark.sql("SELECT (SELECT count(1) FROM {a}), (SELECT coalesce(max(size(embedding)), 0) FROM {u})",
                                  a=chosen, u=usable).first()
    passes = max(1, -(-count * dimensions // pass_components))
    found = [_mine(usable, chosen.where(f"pmod(xxhash64(vec_id), {passes}) = {k}"), positives, negatives,
                   (least_percent, most_percent), scale, dimensions) for k in range(passes)]
    return reduce(DataFrame.unionAll, found)


def _mine(vectors: DataFrame, chosen: DataFrame, positives: int, negatives: int, percent: tuple[int, int], scale: int,
          dimensions: int) -> DataFrame:
    """One pass: the hard negatives of some anchors, stored."""
    table = chosen.toArrow().combine_chunks()
    rows = table.to_batches()[0] if table.num_rows else None
    anchors = list(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(),
                       _whole_numbers(rows.column(2), scale, dimensions))) if rows else []
    best = pin(vectors.sparkSession.sql(
        f"""SELECT anchor_id, vec_id AS positive_id, score AS positive_score, place FROM (
              SELECT *, row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) - 1 AS place FROM {{p}})
            WHERE place < {positives}""", p=_scan(vectors, Positives(anchors, positives), scale, dimensions)), "positives")
    windows: dict[int, dict[int, tuple[int, int]]] = {}
    for anchor_id, place, score in best.select("anchor_id", "place", "positive_score").toLocalIterator():
        # Whole scores from the lower to the upper share of the positive's score.
        windows.setdefault(anchor_id, {})[place] = -(-score * percent[0] // 100), score * percent[1] // 100
    aims = [(*a, [w for _, w in sorted(windows.get(a[0], {}).items())]) for a in anchors]
    return pin(vectors.sparkSession.sql(
        f"""WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY anchor_id, place ORDER BY score DESC, vec_id) AS rank FROM {{n}})
            SELECT r.anchor_id, b.positive_id, r.rank, r.vec_id AS negative_id, b.positive_score, r.score AS negative_score
            FROM ranked r JOIN {{b}} b ON r.anchor_id = b.anchor_id AND r.place = b.place WHERE r.rank <= {negatives}""",
        n=_scan(vectors, Negatives(aims, negatives), scale, dimensions), b=best), "hard-negatives")
