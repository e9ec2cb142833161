"""Token ids of whole texts, with each distinct word tokenised once per process."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starforge.llm.words import text_bytes

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# Words remembered by a process before it starts afresh.
MOST_WORDS = 600_000


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte: itself if printable, else the next from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


BYTE_LETTERS = _byte_letters()


class WordTokens(dict):
    """Ids (unsigned 32-bit, little-endian) of words, filled as they are asked for.

    For tokenizers that lower-case, drop white space and cut between letters and
    punctuation, as ``word_bpe_49k.json`` does: there a text's ids are those of
    its words, one after another.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        plain = word.lower()
        if plain[-1:] in (b".", b",") and plain[-2:-1].isalpha():
            ids = self[plain[:-1]] + self[plain[-1:]]
        elif plain != word and b"<|" not in word:
            ids = self[plain]
        else:
            text = word.decode()
            lower = text.lower()
            if lower.isalpha() and max(lower) < "\u0250":
                # One run of Latin letters, which nothing but lower-casing and the model's merges can change.
                ids = [t.id for t in self.model.tokenize(lower.encode().decode("latin-1").translate(BYTE_LETTERS))]
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = np.array(ids, "<u4").tobytes()
        self[word] = ids
        return ids


_cached: dict[str, WordTokens] = {}


def token_ids(column: pa.Array, path: str) -> Iterator[bytes]:
    """The ids of each text, as bytes; none for a null."""
    data, offsets = text_bytes(column)
    for a, b in zip(offsets[:-1], offsets[1:]):
        words = _cached.get(path)
        if words is None or len(words) > MOST_WORDS:
            words = _cached[path] = WordTokens(path)
        yield b"".join(map(words.__getitem__, data[a:b].tobytes().replace(b"\n", b" ").split(b" ")))
