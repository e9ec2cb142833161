"""How the sources of a language differ in their words, from exact counts of every term.

Every batch of documents is a shard.  In it each source's words are pointers into
the text bytes, one to each word's start.  A multikey quicksort puts them in
order: it sorts a slice of pointers by their next eight bytes, and runs of equal
ones are the slices to sort by the eight bytes after.  In the end every run of
equal words is one term, its length the number of occurrences and its distinct
documents the document frequency.  Spark adds these counts up over all shards.

Sources are compared term by term.  The terms of a language are dealt into tiles,
and a tile returns one partial distance for each pair of sources.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.words import LOWER, blocks, byte_class, text_bytes
from starforge.session import pin

LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
SHARD_BYTES = 16 << 20
# Counts of one tile: terms times sources.
TILE_COUNTS = 1 << 17
SCALE = 1_000_000_000

_LEFT = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], np.uint64)
_COUNTS = "lang string, source string, term string, occurrences long, documents long"


def sort_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the words ``data[start:end]``, none with a zero byte, and where each run of equal ones begins."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    order, first = np.arange(len(start)), np.zeros(len(start), bool)
    first[:1] = True
    place, depth = order.copy(), 0
    while len(place):
        # ``place`` lists the positions of all open slices, whose words agree in their first ``depth`` bytes.
        word, piece = order[place], np.cumsum(first[place])
        left = np.clip(end[word] - start[word] - depth, 0, 8)
        key = eight[np.minimum(start[word] + depth, len(data))].astype(np.uint64) & _LEFT[left]
        by = np.argsort(key) if depth == 0 else np.lexsort((key, piece))
        order[place], key, left = word[by], key[by], left[by]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (piece[1:] != piece[:-1])])
        first[place] = new
        run = np.cumsum(new) - 1
        place, depth = place[(left == 8) & (np.bincount(run)[run] > 1)], depth + 8
    return order, np.flatnonzero(first)


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    size = end - start
    at = np.concatenate([[0], np.cumsum(size)])
    letters = data[np.arange(at[-1]) + np.repeat(start - at[:-1], size)]
    return pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(letters)])


def _count_shard(group: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """(group, term, occurrences, documents) of every term in each group of the documents."""
    data = LOWER[data]
    inside = np.concatenate([[False], LETTER[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    document = np.searchsorted(offsets, start, side="right") - 1
    by_group = np.argsort(group[document], kind="stable")
    bounds = np.searchsorted(group[document][by_group], np.arange(group.max(initial=-1) + 2))
    groups, starts, ends, occurrences, documents = [], [], [], [], []
    for g in np.flatnonzero(np.diff(bounds)):
        words = by_group[bounds[g]:bounds[g + 1]]
        order, first = sort_words(data, start[words], end[words])
        words = words[order]
        run = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(words))))
        distinct = np.sort(run * len(group) + document[words])
        distinct = distinct[np.concatenate([[True], distinct[1:] != distinct[:-1]])]
        groups.append(np.full(len(first), g))
        starts.append(start[words[first]])
        ends.append(end[words[first]])
        occurrences.append(np.diff(np.append(first, len(words))))
        documents.append(np.bincount(distinct // len(group)))
    if not groups:
        return tuple(np.zeros(0, np.int64) if k != 1 else pa.array([], pa.string()) for k in range(4))
    return (np.concatenate(groups), _strings(data, np.concatenate(starts), np.concatenate(ends)),
            np.concatenate(occurrences), np.concatenate(documents))


def _count_terms(batches):
    for batch in batches:
        langs, sources = batch.column(0).dictionary_encode(), batch.column(1).dictionary_encode()
        code = langs.indices.to_numpy().astype(np.int64) * max(1, len(sources.dictionary)) + sources.indices.to_numpy()
        known, group = np.unique(code, return_inverse=True)
        data, offsets = text_bytes(batch.column(2))
        for i, j in blocks(offsets, SHARD_BYTES):
            found, term, occurrences, documents = _count_shard(group[i:j], data[offsets[i]:offsets[j]],
                                                               offsets[i:j + 1] - offsets[i])
            lang, source = np.divmod(known[found], max(1, len(sources.dictionary)))
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), term,
                 pa.array(occurrences, pa.int64()), pa.array(documents, pa.int64())],
                names=["lang", "source", "term", "occurrences", "documents"])


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang``, ``source``, ``term``, ``occurrences`` and ``documents`` over all documents.

    Terms are runs of ASCII letters and of characters beyond ASCII; only A to Z are
    lower-cased.  Null texts, languages and sources count as empty ones, and each
    row is a document, repeated ones too.
    """
    named = docs.selectExpr(*[f"coalesce(CAST(`{c}` AS STRING), '') AS {name}"
                              for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    return docs.sparkSession.sql(
        """SELECT lang, source, term, sum(occurrences) AS occurrences, sum(documents) AS documents
           FROM {c} GROUP BY lang, source, term""", c=named.mapInArrow(_count_terms, _COUNTS))


def _tile_distances(table: pa.Table) -> pa.Table:
    """Sums of absolute differences over the terms of a tile, for each pair of sources.

    Rows without a term give the probability that a source has for terms it lacks.
    """
    sources = table["source"].combine_chunks().dictionary_encode()
    terms = table["term"].combine_chunks().dictionary_encode()
    column, row, share = sources.indices.to_numpy(), terms.indices, table["share"].to_numpy()
    absent = row.is_null().to_numpy(zero_copy_only=False)
    shares = np.zeros((len(terms.dictionary), len(sources.dictionary)), np.int64)
    shares[:, column[absent]] = share[absent]
    shares[row.fill_null(0).to_numpy()[~absent], column[~absent]] = share[~absent]
    distance = np.stack([np.abs(shares - shares[:, [k]]).sum(axis=0) for k in range(shares.shape[1])])
    a, b = np.nonzero(~np.eye(len(distance), dtype=bool))
    return pa.table({"lang": pa.repeat(table["lang"][0], len(a)), "source": sources.dictionary.take(pa.array(a)),
                     "item": sources.dictionary.take(pa.array(b)), "value": distance[a, b]})


def source_divergence(docs: DataFrame, least_documents: int = 30, smoothing: int = 5, most_terms: int = 50) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    A language keeps the terms that at least ``least_documents`` of its documents
    have.  A source's share of a term, in billionths, is smoothed by ``smoothing``
    occurrences of every kept term.  In part ``pair`` the items are the other
    sources of the language, by the sum of the differences of their shares over
    all kept terms.  In part ``term`` they are the up to ``most_terms`` terms whose
    share in the source most exceeds that in the whole language.  Larger values
    come first, equal ones by item.  ``docs`` has ``text``, ``lang`` and
    ``source``; nulls there count as empty strings, and a source whose texts hold
    no word still takes part.
    """
    spark = docs.sparkSession
    share = lambda count, total: (f"1 + (CAST({SCALE} AS DECIMAL(10, 0)) * CAST({count} + {smoothing} AS DECIMAL(20, 0))) "
                                  f"DIV CAST({total} + {smoothing} * kept AS DECIMAL(20, 0))")
    counts = pin(term_counts(docs), "term-counts")
    groups = docs.selectExpr("coalesce(CAST(lang AS STRING), '') AS lang", "coalesce(CAST(source AS STRING), '') AS source").distinct()
    terms = spark.sql(f"""SELECT lang, term, sum(occurrences) AS in_lang FROM {{c}} GROUP BY lang, term
                          HAVING sum(documents) >= {least_documents}""", c=counts)
    kept = pin(spark.sql("""SELECT c.lang, c.source, c.term, c.occurrences, t.in_lang FROM {c} c
                            JOIN {t} t ON c.lang = t.lang AND c.term = t.term""", c=counts, t=terms), "kept-terms")
    sizes = pin(spark.sql(
        """WITH totals AS (SELECT lang, source, sum(occurrences) AS total FROM {k} GROUP BY lang, source),
                langs AS (SELECT lang, sum(occurrences) AS lang_total, count(DISTINCT term) AS kept FROM {k} GROUP BY lang)
           SELECT g.lang, g.source, coalesce(t.total, 0L) AS total, coalesce(l.lang_total, 0L) AS lang_total,
                  coalesce(l.kept, 0L) AS kept
           FROM {g} g LEFT JOIN totals t ON g.lang = t.lang AND g.source = t.source LEFT JOIN langs l ON g.lang = l.lang""",
        k=kept, g=groups), "source-sizes")
    shares = pin(spark.sql(
        f"""SELECT k.lang, k.source, k.term, {share("k.occurrences", "s.total")} AS share,
                   {share("k.in_lang", "s.lang_total")} AS in_lang
            FROM {{k}} k JOIN {{s}} s ON k.lang = s.lang AND k.source = s.source""", k=kept, s=sizes), "term-shares")
    tiled = spark.sql(
        f"""WITH dealt AS (SELECT lang, 1 + max(kept) * count(1) DIV {TILE_COUNTS} AS tiles FROM {{s}} GROUP BY lang)
            SELECT h.lang, h.source, h.term, h.share, pmod(xxhash64(h.term), d.tiles) AS tile
            FROM {{h}} h JOIN dealt d ON h.lang = d.lang
            UNION ALL
            SELECT lang, source, NULL, absent, explode(sequence(0L, tiles - 1)) FROM (
              SELECT s.lang, s.source, d.tiles, CASE WHEN kept = 0 THEN 0L ELSE {share("0", "s.total")} END AS absent
              FROM {{s}} s JOIN dealt d ON s.lang = d.lang)""", h=shares, s=sizes)
    distances = tiled.groupBy("lang", "tile").applyInArrow(
        _tile_distances, "lang string, source string, item string, value long")
    return spark.sql(
        f"""SELECT lang, source, 'pair' AS part, item, value,
              row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank
            FROM (SELECT lang, source, item, sum(value) AS value FROM {{d}} GROUP BY lang, source, item)
            UNION ALL
            SELECT * FROM (
              SELECT lang, source, 'term' AS part, term AS item, share - in_lang AS value,
                row_number() OVER (PARTITION BY lang, source ORDER BY share - in_lang DESC, term) AS rank
              FROM {{h}} WHERE share > in_lang) WHERE rank <= {most_terms}""", d=distances, h=shares)


# Reference SQL (DuckDB) over ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS n, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
words AS (SELECT n, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
counts AS (SELECT lang, source, term, count(*) AS c FROM words GROUP BY ALL),
terms AS (SELECT lang, term, count(*) AS c FROM words GROUP BY ALL HAVING count(DISTINCT n) >= 30),
groups AS (SELECT DISTINCT lang, source FROM docs),
filled AS (SELECT g.lang, g.source, t.term, coalesce(k.c, 0) AS c, t.c AS in_lang
           FROM groups g JOIN terms t USING (lang) LEFT JOIN counts k USING (lang, source, term)),
shares AS (SELECT lang, source, term, c,
             1 + (1000000000::HUGEINT * (c + 5)) // (sum(c) OVER (PARTITION BY lang, source) + 5 * count(*) OVER (PARTITION BY lang, source)) AS p,
             1 + (1000000000::HUGEINT * (in_lang + 5)) // (sum(in_lang) OVER (PARTITION BY lang, source) + 5 * count(*) OVER (PARTITION BY lang, source)) AS q
           FROM filled),
pairs AS (SELECT a.lang, a.source, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
          FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
          LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term GROUP BY ALL)
SELECT lang, source, 'pair' AS part, item, value::BIGINT AS value,
  row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)::INT AS rank FROM pairs
UNION ALL
SELECT * FROM (SELECT lang, source, 'term', term, (p - q)::BIGINT,
  row_number() OVER (PARTITION BY lang, source ORDER BY p - q DESC, term)::INT AS rank FROM shares WHERE c > 0 AND p > q) WHERE rank <= 50
"""
