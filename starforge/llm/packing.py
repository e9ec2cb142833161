"""Packing of tokenised documents into sequences of at most 4096 tokens with little padding.

A document longer than a sequence fills whole sequences first; what is left is
one piece.  Pieces are dealt into groups that one task packs each.  There their
lengths form a histogram, every combination of up to four lengths that fills a
sequence is listed, and non-negative least squares finds how often to use each
so that the histogram is used up.  The counts are rounded down to what is there,
and the rest is packed greedily, longest piece first.  Where that leaves more
than a little padding, the pieces concerned are cut at powers of two, which fill
sequences exactly.
"""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm.tokens import token_ids
from starforge.llm.words import add_columns
from starforge.session import pin

LENGTH = 4096
END_OF_TEXT = 2
# Lengths are rounded up to multiples of this for the histogram.
STEP = 32
PARTS = 4
GROUP = 50_000
MOST_PADDING = 128
ROUNDS = 300

PIECES = "array<struct<start: long, length: long, ids_crc32: long, cuts: array<long>>>"


def _powers(length: int) -> list[int]:
    """The powers of two that add up to ``length``, largest first."""
    return [1 << b for b in reversed(range(length.bit_length())) if length >> b & 1]


def _pieces(tokenizer_path: str, length: int):
    """Whole sequences and the remainder of each document, with checksums of their ids.

    ``cuts`` has the checksums of the remainder's parts when it is cut at powers of two.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                               ("cuts", pa.list_(pa.int64()))]))

    def run(column: pa.Array) -> list[pa.Array]:
        totals, pieces = [], []
        for ids in token_ids(column, tokenizer_path):
            ids = memoryview(ids + END_OF_TEXT.to_bytes(4, "little"))
            n, own = len(ids) // 4, []
            for a in range(0, n, length):
                b, cuts, at = min(a + length, n), [], a
                for size in _powers(b - a) if b - a < length else ():
                    cuts.append(zlib.crc32(ids[4 * at:4 * (at + size)]))
                    at += size
                own.append({"start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b]), "cuts": cuts})
            totals.append(n)
            pieces.append(own)
        return [pa.array(totals, pa.int64()), pa.array(pieces, kind)]
    return run


@cache
def combinations(bins: int, parts: int) -> np.ndarray:
    """All ways to add up to ``bins`` with at most ``parts`` whole numbers, as counts of each number (row: a way)."""
    ways = []

    def extend(own: tuple[int, ...], left: int) -> None:
        if left == 0:
            ways.append(own)
        elif len(own) < parts:
            for size in range(min(left, own[-1] if own else bins), 0, -1):
                if size * (parts - len(own)) < left:
                    break
                extend((*own, size), left - size)

    extend((), bins)
    out = np.zeros((len(ways), bins + 1), np.float32)
    for k, way in enumerate(ways):
        np.add.at(out[k], list(way), 1)
    return out


def repeat_counts(histogram: np.ndarray, ways: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """How often to use each way, never below 0, so that the lengths used come closest to the histogram.

    Accelerated projected gradient steps on the squared difference.
    """
    scale = float(histogram.max(initial=1))
    target = (histogram / max(scale, 1)).astype(np.float32)
    v = np.ones(ways.shape[1], np.float32)
    for _ in range(20):
        v = ways.T @ (ways @ v)
        norm = np.linalg.norm(v)
        v /= norm
    x = y = np.zeros(len(ways), np.float32)
    speed = 1.0
    for _ in range(rounds):
        new = np.maximum(y - ways @ (y @ ways - target) / (1.05 * norm), 0)
        faster = (1 + (1 + 4 * speed * speed) ** 0.5) / 2
        x, y, speed = new, new + (speed - 1) / faster * (new - x), faster
    return x * scale


def pack_lengths(lengths: np.ndarray, length: int = LENGTH, step: int = STEP, parts: int = PARTS) -> list[list[int]]:
    """Sequences as lists of positions in ``lengths``, each position once and no sequence over ``length``."""
    bins = length // step
    size = -(-lengths // step)
    order = np.argsort(size, kind="stable")
    ends = np.cumsum(np.bincount(size, minlength=bins + 1))
    left = np.bincount(size, minlength=bins + 1)
    ways, packed = combinations(bins, parts), []
    wanted = repeat_counts(left.astype(np.float32), ways)
    for k in np.argsort(-wanted, kind="stable"):
        need = ways[k].astype(int)
        used = np.flatnonzero(need)
        times = min(int(wanted[k] + 0.5), int((left[used] // need[used]).min()))
        if wanted[k] < 0.5:
            break
        for _ in range(times):
            own = []
            for s in used:
                at = ends[s] - left[s]
                own += order[at:at + need[s]].tolist()
                left[s] -= need[s]
            packed.append(own)
    rest = np.concatenate([order[ends[s] - left[s]:ends[s]] for s in range(bins + 1)]) if len(lengths) else order
    return packed + _pack_greedily(lengths, rest, length)


def _pack_greedily(lengths: np.ndarray, rest: np.ndarray, length: int) -> list[list[int]]:
    """Each piece, longest first, goes to the fullest sequence with room for it."""
    open_by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms, packed = np.zeros(length + 1, bool), []
    for i in rest[np.argsort(-lengths[rest], kind="stable")].tolist():
        size = int(lengths[i])
        room = size + int(rooms[size:].argmax())
        if rooms[room]:
            k = open_by_room[room].pop()
            rooms[room] = bool(open_by_room[room])
            packed[k].append(i)
        else:
            k, room = len(packed), length
            packed.append([i])
        open_by_room[room - size].append(k)
        rooms[room - size] = True
    return packed


def _pack_group(length: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"),
                               ("ids_crc32", "ascending")])
        sizes, group = table["length"].to_numpy(), table["part"][0].as_py()
        doc, start, crc, total = (table[c].to_pylist() for c in ("doc_id", "start", "ids_crc32", "doc_tokens"))
        whole = np.flatnonzero(sizes == length)
        short = np.flatnonzero(sizes < length)
        out, cut, sequence = [], [], 0

        def place(pieces) -> None:
            nonlocal sequence
            at = 0
            for d, s, n, c, t in pieces:
                out.append((d, s, n, c, t, (group << 32) + sequence, at))
                at += n
            sequence += 1

        for i in whole:
            place([(doc[i], start[i], length, crc[i], total[i])])
        for own in pack_lengths(sizes[short], length):
            own = short[own].tolist()
            filled = int(sizes[own].sum())
            if length - filled > MOST_PADDING and filled & (filled - 1):
                cut += own
            else:
                place([(doc[i], start[i], int(sizes[i]), crc[i], total[i]) for i in own])
        parts = []
        for i in cut:
            at = start[i]
            for n, c in zip(_powers(int(sizes[i])), table["cuts"][i].as_py()):
                parts.append((doc[i], at, n, c, total[i]))
                at += n
        parts.sort(key=lambda p: -p[2])
        own, filled = [], 0
        for p in parts:
            own.append(p)
            filled += p[2]
            if filled == length:
                place(own)
                own, filled = [], 0
        if own:
            place(own)
        names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, zip(*out))})
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
                   length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """One row per piece of a document: its place in the document and in a sequence, and its ids' CRC-32.

    A document's ids are those of its text and an end mark, so a null or empty
    text is one id.  Every id lies in exactly one piece, and the pieces of a
    sequence follow one another without gaps.  Rows that repeat an id, or have
    none, are packed like others.
    """
    spark = docs.sparkSession
    slim = docs.selectExpr(f"CAST(`{doc_id}` AS BIGINT) AS doc_id", f"`{text}` AS text")
    pieces = pin(add_columns(slim, "text", f"doc_tokens long, pieces {PIECES}", _pieces(tokenizer_path, length),
                         keep=["doc_id"]).selectExpr("doc_id", "doc_tokens", "inline(pieces)"), "pieces")
    groups = max(1, round(pieces.count() / group))
    dealt = pieces.selectExpr("*", f"pmod(xxhash64(doc_id, start, ids_crc32), {groups}L) AS part")
    return dealt.groupBy("part").applyInArrow(
        _pack_group(length), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                             "sequence_id long, offset long")
