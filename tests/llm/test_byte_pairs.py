"""Byte-pair ids against the tokenizers library, and texts decoded from them."""

import random

import numpy as np
from tokenizers import Tokenizer

from starforge.llm import byte_pairs
from starforge.llm.tokens import BYTE_TOKENIZER, tokenizer_path

PATH = tokenizer_path(BYTE_TOKENIZER)
# Made up to hit word borders, contractions, blanks of every kind and the special token.
PARTS = ["a", "aa", "e", "th", "in", " ", "  ", "\n", "\t", "\xa0", " ", "\x1c", "'s", "'", "'ll", "1", "22", "½", "!", "...",
         "é", "ß", "日本", "👍🏽", "<|endoftext|>", "<|endof", "The", "ing", "-", "_", "==", "\x00"]


def numbers(ids):
    return np.frombuffer(ids, "<u4").tolist()


def test_ids_and_texts_are_those_of_the_library():
    own, library, rng = byte_pairs.BytePairs(PATH), Tokenizer.from_file(PATH), random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(20_000)]
    for text, encoded in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert numbers(own.encode(text)) == encoded.ids, text
        assert own.decode(own.encode(text)) == library.decode(encoded.ids, skip_special_tokens=False) == text


def test_every_token_is_its_own_encoding():
    own = byte_pairs.BytePairs(PATH)
    assert all(own.encode(text.decode()) == np.uint32(i).tobytes() for i, text in own.text.items()
               if text.isascii() and len(byte_pairs.WORD.findall(text.decode())) == 1)


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(byte_pairs, "CUT_LETTERS", 16)
    own, library, rng = byte_pairs.BytePairs(PATH), Tokenizer.from_file(PATH), random.Random(5)
    for text in ["".join(rng.choices(PARTS, k=200)) for _ in range(200)] + ["ab" * 50_000, " " * 5_000 + "x"]:
        assert numbers(own.encode(text)) == library.encode(text, add_special_tokens=False).ids


def test_bytes_that_are_no_text():
    own, library = byte_pairs.BytePairs(PATH), Tokenizer.from_file(PATH)
    ids = numbers(own.encode("日本 é"))
    for k in range(len(ids)):
        assert own.decode(np.array(ids[k:], "<u4").tobytes()) == library.decode(ids[k:], skip_special_tokens=False)


def test_tables(spark):
    rows = [(1, "Some text.", 7), (2, None, 8), (3, "", None), (3, "", None), (None, "odd", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    found = byte_pairs.decode_texts(byte_pairs.encode_texts(docs, PATH).selectExpr("*", "1 AS decoded"), PATH)
    assert found.columns == ["doc_id", "text", "ids", "decoded"]
    assert sorted((str(r.doc_id), r.decoded) for r in found.collect()) == sorted((str(i), t or "") for i, t, _ in rows)
    assert byte_pairs.encode_texts(docs.limit(0), PATH).isEmpty()
