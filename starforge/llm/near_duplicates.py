"""Groups of near-duplicate documents by a forest of sorted MinHash signatures.

A document is the set of its distinct runs of five words.  Documents with equal
sets form a class, and only one document of a class goes on.  Its signature of
128 minimum hashes is cut into 16 keys of 8; each key is one sort order (a tree
of the forest, read from left to right).  Next to a document stand those that
share the longest prefix of its key, so a sparse region is compared at a short
common prefix and a crowded one only at the long prefixes of its closest
neighbours: the number of candidates stays in proportion to the documents.
Candidates are confirmed on their full sets, closest neighbours first; the others
only where that has not yet put both documents into one group.

In a large family, copies of one original may be similar to it but hardly to one
another.  A candidate that fails is therefore compared with the centre of its
neighbour's group, the document with the most confirmed links, until no such
comparison links anything new.

Where very many documents resemble one another, as around a long common passage,
the closest neighbours of a document can hide a copy of it.  Documents that have
more neighbours in some tree than were looked at are therefore searched by their
words as well, and completely.  Each lists its shingles from the rarest to the
commonest.  Going through two such lists, the first shingle that both have comes
early if they are similar enough, as the rest must suffice for the overlap; those
pairs are compared if they are in different groups.  Common passages come last in
every list, so a crowd around one of them yields few comparisons.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.words import add_columns, blocks, byte_class, mix, split_words, text_bytes
from starforge.operators.components import connected_components
from starforge.session import pin

WORD = ~byte_class((0x20, 0x20), (0x09, 0x0D))
SHINGLE = 5
TREES, DEPTH = 16, 8
HASHES = TREES * DEPTH
LEAST_PREFIX = 2
NEIGHBOURS = 4
# Documents of one shingle that are paired in one list; more are dealt into blocks, and pairs of blocks are lists.
BLOCK = 1024
PAIRS_AT_ONCE = 1 << 21

_RNG = np.random.default_rng(75)
_SLOPES = _RNG.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_STARTS = _RNG.integers(0, 2**32, HASHES, dtype=np.uint32)


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle keys of all documents, each with the document's index in its top
    16 bits, and the position of each document's first key."""
    words = split_words(data, offsets, WORD)
    n = len(words.hash)
    h, first = np.concatenate([words.hash, np.zeros(SHINGLE - 1, np.uint64)]), words.first
    s = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        s = mix(s + h[k:k + n])
    counts = np.diff(first)
    doc = np.repeat(np.arange(len(counts)), counts)
    whole = np.arange(n) + SHINGLE <= first[1:][doc]
    for d in np.flatnonzero((counts > 0) & (counts < SHINGLE)):
        value = np.zeros(1, np.uint64)
        for x in h[first[d]:first[d + 1]]:
            value = mix(value + x)
        s[first[d]], whole[first[d]] = value[0], True
    keys = np.unique((doc[whole].astype(np.uint64) << np.uint64(48)) | (s[whole] >> np.uint64(16)))
    return keys, np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(48))


def _binary(values: np.ndarray, width: int, valid: np.ndarray) -> pa.Array:
    """Rows of ``width`` bytes as binary values; null where not valid."""
    at = np.arange(len(valid) + 1, dtype=np.int32) * width
    plain = pa.BinaryArray.from_buffers(pa.binary(), len(valid), [None, pa.py_buffer(at), pa.py_buffer(values.tobytes())])
    return pa.compute.if_else(pa.array(valid), plain, pa.scalar(None, pa.binary()))


def _sign(column: pa.Array) -> list[pa.Array]:
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    size, sums = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
    signature, bits = np.zeros((n, HASHES), np.uint32), np.zeros((n, HASHES), np.uint8)
    for i, j in blocks(offsets):
        keys, first = _shingles(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        size[i:j] = np.diff(first)
        some = np.flatnonzero(size[i:j])
        if not len(some):
            continue
        h = mix(keys & np.uint64(2**48 - 1))
        at = first[some]
        sums[i + some, 0] = np.add.reduceat(h, at)
        sums[i + some, 1] = np.add.reduceat(mix(h), at)
        low = (h >> np.uint64(32)).astype(np.uint32)
        for k in range(HASHES):
            signature[i + some, k] = np.minimum.reduceat(low * _SLOPES[k] + _STARTS[k], at)
    bits = np.packbits((mix(signature.astype(np.uint64)) >> np.uint64(40)).astype(np.uint8) & 1, axis=1)
    valid = size > 0
    return [pa.array(size), _binary(sums, 16, valid), _binary(signature, 4 * HASHES, valid),
            _binary(bits, HASHES // 8, valid)]


def _most_bits(least_percent: int) -> int:
    """In how many one-bit hashes two documents of this similarity may differ: the average and five deviations."""
    differ = (1 - least_percent / 100) / 2
    return int(HASHES * differ + 5 * (HASHES * differ * (1 - differ)) ** 0.5)


def _neighbours(most_bits: int):
    """Pairs of neighbours in sorted keys that share a long enough prefix and whose bits mostly agree.

    A row with ``apart`` 0 marks a document that may have more such neighbours than were looked at, also because
    they are in another partition.
    """
    def unseen(documents: np.ndarray) -> np.ndarray:
        documents = np.unique(documents)
        return np.stack([documents, documents, np.zeros(len(documents), np.int64)])

    def batch_of(pairs: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], names=["a", "b", "apart"])

    def run(batches):
        held = None
        for batch in batches:
            tree, doc = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            key = np.frombuffer(text_bytes(batch.column(2))[0], np.uint32).reshape(-1, DEPTH)
            bits = np.frombuffer(text_bytes(batch.column(3))[0], np.uint64).reshape(-1, HASHES // 64)
            found = [unseen(doc[:NEIGHBOURS] if held is None else doc[:0])]
            if held:
                tree, doc, key, bits = (np.concatenate(x) for x in zip(held, (tree, doc, key, bits)))
            for step in range(1, min(NEIGHBOURS + 1, len(doc))):
                shared = np.cumprod(key[step:] == key[:-step], axis=1, dtype=np.int8).sum(axis=1)
                differ = np.bitwise_count(bits[step:] ^ bits[:-step]).sum(axis=1)
                hit = (shared >= LEAST_PREFIX) & (differ <= most_bits) & (tree[step:] == tree[:-step])
                a, b = np.sort([doc[step:][hit], doc[:-step][hit]], axis=0)
                found.append(np.stack([a, b, np.full(len(a), step)]))
                if step == NEIGHBOURS:
                    full = (shared >= LEAST_PREFIX) & (tree[step:] == tree[:-step])
                    found.append(unseen(np.concatenate([doc[step:][full], doc[:-step][full]])))
            held = tuple(x[-NEIGHBOURS:] for x in (tree, doc, key, bits))
            yield batch_of(np.concatenate(found, axis=1))
        if held:
            yield batch_of(unseen(held[1]))
    return run


def _sets(column: pa.Array) -> list[pa.Array]:
    data, offsets = text_bytes(column)
    out = []
    for i, j in blocks(offsets):
        keys, first = _shingles(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        keys &= np.uint64(2**48 - 1)
        out += [keys[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
    return [pa.array(out, pa.binary())]


def _runs(batches):
    """One row for each shingle of each document."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(2))
        counts = np.diff(offsets) // 8
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.frombuffer(data, np.int64)), *(pa.array(np.repeat(batch.column(k).to_numpy(), counts)) for k in (0, 1))],
            names=["run", "doc_id", "component"])


def _early_pairs(least: int, most_bits: int):
    """Pairs of documents from different groups in lists of those that share a shingle.

    A document at place p of its n shingles has n - p left for the overlap, which
    must be large enough for the similarity of the pair if this is their first.
    """
    def run(batches):
        for batch in batches:
            lists = batch.column(0)
            doc, group, size, place, low, high = (x.to_numpy() for x in lists.flatten().flatten())
            # Bits of signed numbers would be counted in their absolute values.
            low, high = low.view(np.uint64), high.view(np.uint64)
            length = lists.value_lengths().to_numpy()
            many = np.repeat(np.cumsum(length), length) - np.arange(len(doc)) - 1
            ends = np.cumsum(many)
            i = 0
            while i < len(doc):
                j = max(i + 1, int(np.searchsorted(ends, ends[i] - many[i] + PAIRS_AT_ONCE, side="right")))
                left = np.repeat(np.arange(i, j), many[i:j])
                right = left + 1 + np.arange(len(left)) - np.repeat(ends[i:j] - many[i:j] - ends[i] + many[i], many[i:j])
                rest = np.minimum(size[left] - place[left], size[right] - place[right])
                hit = (group[left] != group[right]) & ((100 + least) * rest >= least * (size[left] + size[right]))
                left, right = left[hit], right[hit]
                hit = np.bitwise_count(low[left] ^ low[right]) + np.bitwise_count(high[left] ^ high[right]) <= most_bits
                a, b = np.unique(np.sort([doc[left[hit]], doc[right[hit]]], axis=0), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
                i = j
    return run


def _similar(least: int):
    def run(batches):
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= least * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(linked, pa.bool_())],
                                             names=["a", "b", "linked"])
    return run


def _hidden_pairs(signed: DataFrame, sets: DataFrame, crowded: DataFrame, groups: DataFrame, least: int,
                  most_bits: int) -> DataFrame:
    """All pairs of crowded documents from different groups that may be similar enough, by their rarest shingles."""
    spark = sets.sparkSession
    runs = spark.sql(
        """SELECT s.doc_id, coalesce(g.component, s.doc_id) AS component, s.shingles FROM {s} s
           LEFT SEMI JOIN {c} c ON s.doc_id = c.doc_id LEFT JOIN {g} g ON s.doc_id = g.node""",
        s=sets, c=crowded, g=groups).mapInArrow(_runs, "run long, doc_id long, component long")
    # Shingles of a single group pair nothing, but they count for the places of the others.
    shared = spark.sql("SELECT run, count(1) AS docs FROM {r} GROUP BY run HAVING min(component) <> max(component)", r=runs)
    marks = spark.sql(
        """SELECT doc_id, first(n_shingles) AS n, CAST(conv(hex(substring(first(bits), 1, 8)), 16, -10) AS BIGINT) AS low,
                  CAST(conv(hex(substring(first(bits), 9, 8)), 16, -10) AS BIGINT) AS high
           FROM {s} s LEFT SEMI JOIN {c} c ON s.doc_id = c.doc_id GROUP BY doc_id""", s=signed, c=crowded)
    early = pin(spark.sql(
        f"""SELECT run.run, doc_id, component, n, low, high, n - total + place AS place FROM (
              SELECT l.doc_id, component, n, low, high, size(runs) AS total,
                posexplode(slice(runs, 1, CAST(greatest(0, size(runs) - ceil({least} * n / 100) + 1) AS INT))) AS (place, run)
              FROM (SELECT r.doc_id, r.component, array_sort(collect_set(struct(s.docs, r.run))) AS runs
                    FROM {{r}} r JOIN {{s}} s ON r.run = s.run GROUP BY r.doc_id, r.component) l
              JOIN {{m}} m ON l.doc_id = m.doc_id)""", r=runs, s=shared, m=marks), "rare-shingles")
    # Of each shingle, documents for which even the smallest of the others is too large to be similar enough go.
    dealt = spark.sql(
        f"""WITH sized AS (SELECT run, min(n) AS least FROM {{e}} GROUP BY run HAVING min(component) <> max(component)),
                 fit AS (SELECT e.* FROM {{e}} e JOIN sized z ON e.run = z.run WHERE {100 + least} * (n - place) >= {least} * (n + z.least)),
                 blocks AS (SELECT run, 1 + count(1) DIV {BLOCK} AS blocks FROM fit GROUP BY run HAVING min(component) <> max(component))
            SELECT f.*, pmod(xxhash64(doc_id), blocks) AS block, explode(sequence(0L, blocks - 1)) AS other
            FROM fit f JOIN blocks b ON f.run = b.run""", e=early)
    lists = spark.sql("""SELECT collect_list(struct(doc_id, component, n, place, low, high)) AS docs FROM {d}
                         GROUP BY run, least(block, other), greatest(block, other)""", d=dealt)
    return lists.mapInArrow(_early_pairs(least, most_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_percent: int = 75) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets overlap by ``least_percent`` or more of
    their union; ``component_id`` is the smallest id reachable by links and
    ``kept`` marks the one document of each group whose id that is.  Words are
    split at ASCII white space after lower-casing A to Z; a text of fewer than
    five words is one shingle.  A null or empty text has no shingles and is
    linked with nothing.  Rows that repeat an id with the same text all keep
    that id; rows with a null id are linked with nothing.
    """
    spark, most_bits = docs.sparkSession, _most_bits(least_percent)
    texts = docs.selectExpr(f"CAST(`{doc_id}` AS BIGINT) AS doc_id", f"`{text}` AS text")
    signed = pin(add_columns(texts, "text", "n_shingles long, set_id binary, signature binary, bits binary", _sign,
                             keep=["doc_id"]), "signatures")
    classes = spark.sql("""SELECT set_id, min(doc_id) AS doc_id FROM {s}
                           WHERE set_id IS NOT NULL AND doc_id IS NOT NULL GROUP BY set_id""", s=signed)
    trees = spark.sql(
        f"""SELECT tree, doc_id, substring(signature, tree * {4 * DEPTH} + 1, {4 * DEPTH}) AS prefix, bits
            FROM (SELECT s.doc_id, s.signature, s.bits, explode(sequence(0, {TREES - 1})) AS tree
                  FROM {{s}} s JOIN {{c}} c ON s.doc_id = c.doc_id AND s.set_id = c.set_id)""", s=signed, c=classes)
    found = pin(trees.repartitionByRange("tree", "prefix", "doc_id").sortWithinPartitions("tree", "prefix", "doc_id")
                .mapInArrow(_neighbours(most_bits), "a long, b long, apart long")
                .groupBy("a", "b").agg({"apart": "min"}).toDF("a", "b", "apart"), "pairs")
    pairs, crowded = found.where("a <> b"), found.where("apart = 0").selectExpr("a AS doc_id")

    # Later comparisons are between these documents too.  Their ids are stored first: as long as those are few,
    # Spark then need not shuffle every text to find them.
    paired = pin(spark.sql("SELECT a AS doc_id FROM {p} UNION SELECT b FROM {p} UNION SELECT doc_id FROM {c}",
                           p=pairs, c=crowded), "paired")
    needed = spark.sql("SELECT t.* FROM {t} t LEFT SEMI JOIN {p} p ON t.doc_id = p.doc_id", t=texts, p=paired)
    sets = pin(add_columns(needed, "text", "shingles binary", _sets, keep=["doc_id"]), "shingles")

    def confirm(candidates: DataFrame) -> DataFrame:
        """The candidates with the column ``linked``, decided on the full sets of both documents."""
        both = spark.sql("""SELECT p.a, p.b, x.shingles AS x, y.shingles AS y FROM {p} p
                            JOIN {s} x ON p.a = x.doc_id JOIN {s} y ON p.b = y.doc_id""", p=candidates, s=sets)
        return pin(both.mapInArrow(_similar(least_percent), "a long, b long, linked boolean"), "links")

    tested = confirm(pairs.where("apart = 1"))
    links = tested.where("linked").select("a", "b")
    groups = pin(connected_components(links), "groups")
    waiting = spark.sql("""SELECT a, b, false AS failed FROM {p} WHERE apart > 1
                           UNION ALL SELECT a, b, true FROM {t} WHERE NOT linked""", p=pairs, t=tested)
    while True:
        # Comparisons that could still join two groups.
        waiting = pin(spark.sql(
            """SELECT * FROM (SELECT w.a, w.b, w.failed, coalesce(x.component, w.a) AS ca, coalesce(y.component, w.b) AS cb
                              FROM {w} w LEFT JOIN {g} x ON w.a = x.node LEFT JOIN {g} y ON w.b = y.node)
               WHERE ca <> cb""", w=waiting, g=groups), "waiting")
        centres = spark.sql(
            """SELECT g.component, max_by(d.node, struct(d.degree, -d.node)) AS centre FROM {g} g
               JOIN (SELECT node, count(1) AS degree FROM (SELECT a AS node FROM {l} UNION ALL SELECT b FROM {l})
                     GROUP BY node) d ON g.node = d.node GROUP BY g.component""", g=groups, l=links)
        retry = spark.sql(
            """SELECT r.* FROM (
                 SELECT a, b FROM {w} WHERE NOT failed
                 UNION SELECT least(n.node, c.centre), greatest(n.node, c.centre)
                 FROM (SELECT a AS node, cb AS other FROM {w} WHERE failed UNION SELECT b, ca FROM {w} WHERE failed) n
                 JOIN {c} c ON n.other = c.component) r
               LEFT ANTI JOIN {t} t ON r.a = t.a AND r.b = t.b""", w=waiting, c=centres, t=tested)
        again = confirm(retry)
        new = again.where("linked").select("a", "b")
        if new.isEmpty():
            break
        tested, links = tested.unionByName(again), links.union(new)
        groups = pin(connected_components(groups.union(new)), "groups")
        waiting = spark.sql("""SELECT a, b, failed FROM {w} WHERE failed
                               UNION SELECT a, b, true FROM {n} WHERE NOT linked""", w=waiting, n=again)

    hidden = _hidden_pairs(signed, sets, crowded, groups, least_percent, most_bits)
    new = confirm(hidden).where("linked").select("a", "b")
    if not new.isEmpty():
        groups = pin(connected_components(groups.union(new)), "groups")
    return spark.sql(
        """SELECT s.doc_id, s.n_shingles, coalesce(g.component, c.doc_id, s.doc_id) AS component_id,
                  coalesce(s.doc_id = coalesce(g.component, c.doc_id, s.doc_id), true) AS kept
           FROM {s} s LEFT JOIN {c} c ON s.set_id = c.set_id AND s.doc_id IS NOT NULL
           LEFT JOIN {g} g ON c.doc_id = g.node""",
        s=signed.select("doc_id", "n_shingles", "set_id"), c=classes, g=groups)
