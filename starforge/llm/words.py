"""Splitting Arrow text columns into hashed words with numpy, without one Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)
_BASE = np.uint64(0x2545F4914F6CDD1D)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes of these inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


class Words(NamedTuple):
    """Words of a run of documents: hash and byte range of each, and each document's first word
    (one more entry than documents, so that ``first[i]:first[i + 1]`` are document i's)."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _SHIFT)) * _MULTIPLIER
    return h ^ (h >> np.uint64(29))


_powers: dict[str, np.ndarray] = {}


def _byte_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK_BYTES)
        inverse = pow(int(_BASE), -1, 2**64)
        for name, base in (("up", _BASE), ("down", np.uint64(inverse))):
            steps = np.full(size, base)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, end to end, and where each begins (a null is an empty text)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    body = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return body[at[0]:at[-1]], at - at[0]


def blocks(offsets: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive document ranges of at most ``most`` bytes each; a longer document is a range by itself."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, side="right")) - 1)
        yield i, j
        i = j


def split_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Maximal runs of word bytes within each document, after lower-casing A to Z."""
    data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    bounds = offsets[offsets < len(data)]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    begins[bounds] = inside[bounds]
    ends = inside[:-1] & ~inside[1:]
    last = offsets[offsets > 0] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if len(start) == 0:
        return Words(np.zeros(0, np.uint64), start, end, np.zeros(len(offsets), np.int64))
    up, down = _byte_powers(len(data))
    terms = _BYTE_CODES[data] * up[:len(data)]
    total = np.cumsum(terms)
    h = mix((total[end - 1] - total[start] + terms[start]) * down[start])
    return Words(h, start, end, np.searchsorted(start, offsets))


class HashIndex:
    """Positions of a fixed set of distinct 64-bit hashes, looked up for whole arrays at once."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes, kind="stable")
        self.sorted = hashes[self.order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The index of each hash in the set, or -1."""
        found = np.full(len(hashes), -1, np.int64)
        if len(self.sorted):
            at = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
            k = np.minimum(np.searchsorted(self.sorted, hashes[at]), len(self.sorted) - 1)
            hit = self.sorted[k] == hashes[at]
            found[at[hit]] = self.order[k[hit]]
        return found


def add_columns(df: DataFrame, text: str, added: str, compute: Callable[..., list[pa.Array]],
                keep: list[str] | None = None, more: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with columns computed from its text column, batch by batch.

    ``added`` declares the new columns (DDL) and ``compute`` returns one array
    for each, given the text column and the columns in ``more``.  ``keep`` names the input columns to retain (default: all); a new
    column replaces an input column of the same name.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new.fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in names and (keep is None or f.name in keep)]

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(kept))]
                                                 + compute(*batch.columns[len(kept):]),
                                                 names=[f.name for f in kept] + [f.name for f in new.fields])

    chosen = df.selectExpr(*[f"`{f.name}`" for f in kept], f"CAST(`{text}` AS STRING) AS _text",
                           *[f"`{c}` AS _more_{k}" for k, c in enumerate(more)])
    return chosen.mapInArrow(run, StructType(kept + new.fields))
