"""Byte-pair token ids of whole texts by dynamic programming over prefixes, and texts from ids.

Byte-pair encoding gives every prefix of a word one last token, whatever follows.
An automaton over the vocabulary names the tokens that are suffixes of a prefix;
the last token is the one that also stays apart from the last token before it,
which the order of the merges along their common border decides.  The last
tokens of all prefixes, followed back from the end of the word, are its ids.  The
time is proportional to a word's length, so one unbroken run of a million letters
is no harder than as many words.  Each distinct word is encoded once per process.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from starforge.llm.tokens import BYTE_LETTERS
from starforge.llm.words import add_columns, text_bytes

# How byte-level tokenizers cut a text into words: contractions, letters, numbers, other signs, white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Between a sign and a blank one word always ends, so long texts may be cut there.
_CUT = regex.compile(r"(?<=\S)(?= )")
CUT_LETTERS = 1 << 20
# Words and pairs of tokens that a process remembers before it starts afresh, and the longest word remembered.
MOST_REMEMBERED = 150_000
LONGEST_REMEMBERED = 64

_NEVER = 1 << 62


class TokenTexts:
    """What each id stands for, read from a file of the ``tokenizers`` library with a byte-level vocabulary."""

    def __init__(self, path: str):
        self._read(path)

    def _read(self, path: str) -> dict:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letter_bytes = {letter: bytes([byte]) for byte, letter in BYTE_LETTERS.items()}
        self.text = {i: b"".join(map(letter_bytes.__getitem__, token)) for token, i in content["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.text |= {i: token.encode() for token, i in self.special.items()}
        return content["model"]

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
        parts = (map(self.text.get, np.frombuffer(ids[k:k + CUT_LETTERS], "<u4").tolist())
                 for k in range(0, len(ids), CUT_LETTERS))
        return b"".join(filter(None, chain.from_iterable(parts))).decode("utf-8", "replace")


class BytePairs(TokenTexts):
    """A vocabulary with its merges and an automaton that finds its tokens."""

    def __init__(self, path: str):
        model = self._read(path)
        ids = model["vocab"]
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            self.halves[ids[left + right]] = (*pair, rank)
        self.suffixes = ahocorasick.Automaton()
        for token, i in ids.items():
            if i not in self.special.values():
                self.suffixes.add_word(self.text[i].decode("latin-1"), (i, len(self.text[i])))
        self.suffixes.make_automaton()
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.borders: tuple[dict, dict] = {}, {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}

    def _border(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts that stood at one end of a token while it was merged, from its outermost byte to itself,
        each with the rank of the merge that took it up."""
        found = self.borders[side].get(token)
        if found is None:
            found, part, taken = [], token, _NEVER
            while True:
                found.append((part, taken))
                if part not in self.halves:
                    break
                halves = self.halves[part]
                part, taken = halves[side], halves[2]
            found.reverse()
            self.borders[side][token] = found
        return found

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens side by side are what encoding their joint text gives.

        Merges go by rank, equal ones from left to right.  The border holds unless
        two parts that touch it at one time merge before either is taken up on its
        own side.
        """
        known = self.apart.get((left, right))
        if known is None:
            ends, begins, i, j = self._border(left, 1), self._border(right, 0), 0, 0
            while True:
                (a, a_taken), (b, b_taken) = ends[i], begins[j]
                rank = self.rank.get((a, b), _NEVER)
                if rank < a_taken and rank <= b_taken:
                    known = False
                elif a_taken == b_taken == _NEVER:
                    known = True
                if known is not None:
                    break
                if a_taken <= b_taken:
                    i += 1
                else:
                    j += 1
            if len(self.apart) >= MOST_REMEMBERED:
                self.apart.clear()
            self.apart[left, right] = known
        return known

    def encode_word(self, word: bytes) -> list[int]:
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        for end, match in self.suffixes.iter(word.decode("latin-1")):
            if last[end + 1] is None:
                before = end + 1 - match[1]
                if before == 0 or (last[before] and self.stay_apart(last[before][0], match[0])):
                    last[end + 1] = match
        ids, at = [], len(word)
        while at:
            token, size = last[at]
            ids.append(token)
            at -= size
        return ids[::-1]

    def _word_ids(self, word: str) -> bytes:
        found = np.array(self.encode_word(word.encode()), "<u4").tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self.words) >= MOST_REMEMBERED:
                self.words.clear()
            self.words[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers; the strings of special tokens get theirs."""
        if self.split_special is None or not any(s in text for s in self.special):
            return self._encode_plain(text)
        return b"".join(np.uint32(self.special[part]).astype("<u4").tobytes() if part in self.special
                        else self._encode_plain(part) for part in self.split_special.split(text))

    def _encode_plain(self, text: str) -> bytes:
        ids = []
        for piece in _pieces(text):
            for word in WORD.findall(piece):
                found = self.words.get(word)
                ids.append(self._word_ids(word) if found is None else found)
        return b"".join(ids)


def _pieces(text: str) -> Iterator[str]:
    """A long text in parts that can be encoded one after another."""
    at = 0
    while len(text) - at > CUT_LETTERS:
        cut = _CUT.search(text, at + CUT_LETTERS)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:] if at else text


@cache
def _loaded(kind: type, path: str) -> TokenTexts:
    """One per process; decoding does without the merges and the automaton."""
    return kind(path)


def encode_texts(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``: the token ids of each whole text, as little-endian unsigned 32-bit numbers.

    ``path`` is the tokenizer's file.  The ids are those that the ``tokenizers``
    library gives without added tokens; a null or empty text has none.  A column
    named ``ids`` is replaced.
    """
    def run(column: pa.Array) -> list[pa.Array]:
        words = _loaded(BytePairs, path)
        data, offsets = text_bytes(column)
        return [pa.array((words.encode(data[a:b].tobytes().decode()) for a, b in zip(offsets[:-1], offsets[1:])), pa.binary())]
    return add_columns(docs, text, "ids binary", run)


def decode_texts(encoded: DataFrame, path: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``: the text that each row's ids stand for (null: empty), special tokens included.

    A column named ``decoded`` is replaced.
    """
    def run(_: pa.Array, column: pa.Array) -> list[pa.Array]:
        words = _loaded(TokenTexts, path)
        return [pa.array((words.decode(value.as_py() or b"") for value in column), pa.string())]
    return add_columns(encoded.selectExpr("*", "'' AS _none"), "_none", "decoded string", run, more=(ids,)).drop("_none")
