"""Passages of benchmark items in training documents, found with a full-text index of each shard.

Every batch of documents is a shard.  Words that no benchmark item has cannot be
part of a match, so a shard's index holds only the runs of words that some item
has.  The benchmark's windows of 13 words are searched in it backwards, all at
once, and their positions become spans to remove.  The documents are read once
for every 16 MB of benchmark text and are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.fm_index import FMIndex
from starforge.llm.words import HashIndex, add_columns, blocks, byte_class, split_words, text_bytes
from starforge.session import pin

WORD = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
WINDOW = 13
# Benchmark text sent to every task at once; a larger benchmark takes more passes over the documents.
PASS_BYTES = 16 << 20
SHARD_BYTES = 16 << 20

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class Windows:
    """The windows of some benchmark items as word numbers, by window length."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        data, offsets = text_bytes(pa.array([t for _, t in items], pa.string()))
        words = split_words(data, offsets, WORD)
        known, number = np.unique(words.hash, return_inverse=True)
        self.index, self.names = HashIndex(known), [i for i, _ in items]
        by_length: dict[int, tuple[list, list]] = {}
        for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            size = min(window, b - a)
            if size:
                phrases, owners = by_length.setdefault(int(size), ([], []))
                phrases.append(np.lib.stride_tricks.sliding_window_view(number[a:b] + 1, size))
                owners.append(np.full(b - a - size + 1, k))
        self.by_length = {n: (np.concatenate(p), np.concatenate(o)) for n, (p, o) in by_length.items()}
        self.shortest = min(self.by_length, default=0)

    def search(self, number: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(owner, first word, length) of each occurrence in documents whose words are numbered from 1, or 0 if unknown."""
        none = np.zeros(0, np.int64)
        if not self.shortest or not len(number):
            return none, none, none
        edge = np.zeros(len(number) + 1, bool)
        edge[first] = True
        inside = np.concatenate([[False], number > 0, [False]])
        begin = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        long = end - begin >= self.shortest
        begin, size = begin[long], (end - begin)[long] + 1
        if not len(begin):
            return none, none, none
        ends = np.cumsum(size)
        source = np.arange(ends[-1]) - np.repeat(ends - size, size) + np.repeat(begin, size)
        text = number[np.minimum(source, len(number) - 1)].copy()
        text[ends - 1] = 0
        index, found = FMIndex(text), []
        for n, (phrases, owners) in self.by_length.items():
            phrase, position = index.find(phrases)
            found.append((owners[phrase], source[position], np.full(len(phrase), n)))
        return tuple(np.concatenate(x) for x in zip(*found))


def _hit_words(n: int, first: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of ``n`` words lie in an occurrence, and the merged spans of such words within documents."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + size, -1)
    hit = np.cumsum(change)[:n] > 0
    edge = np.zeros(n + 1, bool)
    edge[first] = True
    padded = np.concatenate([[False], hit, [False]])
    return hit, np.flatnonzero(hit & (~padded[:-2] | edge[:-1])), np.flatnonzero(hit & (~padded[2:] | edge[1:]))


def _matches(windows: Windows):
    def run(column: pa.Array, items: pa.Array | None = None, hits: pa.Array | None = None) -> list[pa.Array]:
        """Matches of one pass, merged with the items and hits of the passes before it."""
        data, offsets = text_bytes(column)
        out = [[], [], items.to_pylist() if items else [[] for _ in column], hits.to_pylist() if hits else [()] * len(column), []]
        for i, j in blocks(offsets, SHARD_BYTES):
            body, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
            # Of each block's words only these small columns stay, as the hashes of a whole shard take much memory.
            parts, first, n = [], [], 0
            for a, b in blocks(at):
                words = split_words(body[at[a]:at[b]], at[a:b + 1] - at[a], WORD)
                parts.append([x.astype(np.int32) for x in (windows.index.find(words.hash) + 1, words.start + at[a], words.end + at[a])])
                first.append(words.first[:-1] + n)
                n += len(words.hash)
            number, start, end = (np.concatenate(x) for x in zip(*parts))
            first = np.concatenate([*first, [n]])
            owner, begin, size = windows.search(number, first)
            document = np.searchsorted(first, begin, side="right") - 1
            for d, k in np.unique(np.stack([document, owner]), axis=1).T:
                if windows.names[k] not in out[2][i + d]:
                    out[2][i + d].append(windows.names[k])
            earlier = np.array([(first[d] + x["start"], x["end"] - x["start"]) for d in range(j - i) for x in out[3][i + d]],
                               np.int64).reshape(-1, 2)
            hit, left, right = _hit_words(len(number), first, np.concatenate([begin, earlier[:, 0]]),
                                          np.concatenate([size, earlier[:, 1]]))
            out[0] += np.diff(first).tolist()
            out[1] += np.diff(np.concatenate([[0], np.cumsum(hit)])[first]).tolist()
            merged, spans = [[] for _ in range(j - i)], [[] for _ in range(j - i)]
            for a, b in zip(left, right):
                d = int(np.searchsorted(first, a, side="right")) - 1
                merged[d].append({"start": int(a - first[d]), "end": int(b + 1 - first[d])})
                text = body[at[d]:at[d + 1]]
                # Bytes 80 to BF continue a character.
                spans[d].append({"start": int(np.count_nonzero((text[:start[a] - at[d]] & 0xC0) != 0x80)),
                                 "end": int(np.count_nonzero((text[:end[b] - at[d]] & 0xC0) != 0x80))})
            out[3][i:j] = merged
            out[4] += spans
        return [pa.array(x, t) for x, t in zip(out, (pa.int64(), pa.int64(), pa.list_(pa.string()), _SPANS, _SPANS))]
    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items``, ``spans`` and ``contaminated``.

    A window is ``window`` consecutive words of an item, or the whole of a
    shorter item.  A word inside any occurrence of a window is hit; ``items`` are
    the ids (as text) of items with such windows, ``spans`` the merged passages
    in code points.  An item that is there several times counts once, and items
    with one id are one item.  A document is contaminated when at least a twentieth of its
    words are hit.  Null or wordless texts and items match nothing.  Columns
    with one of the new names, or named ``hits``, are replaced.
    """
    items = benchmark.selectExpr(f"CAST(`{item_id}` AS STRING) AS id", f"`{item_text}` AS text").where("text <> ''")
    size = items.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    passes = max(1, -(-size // pass_bytes))
    new = ("n_words long, n_hit long, items array<string>, hits array<struct<start: long, end: long>>, "
           "spans array<struct<start: long, end: long>>")
    found = docs.select(*[f"`{c}`" for c in docs.columns
                          if c.lower() not in ("n_words", "n_hit", "items", "hits", "spans", "contaminated")])
    for k in range(passes):
        # Storing a pass frees its part of the benchmark before the next is read.
        found = pin(found, "contamination") if k else found
        part = [tuple(r) for r in items.where(f"pmod(xxhash64(id, text), {passes}) = {k}").collect()]
        found = add_columns(found, text, new, _matches(Windows(part, window)), more=("items", "hits") if k else ())
    return found.selectExpr("*", "n_hit > 0 AND 20 * n_hit >= n_words AS contaminated").drop("hits")
