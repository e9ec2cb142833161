"""Packing: every token in exactly one place, sequences without gaps, and little padding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from starforge.llm.packing import pack_documents, pack_lengths
from starforge.llm.tokens import tokenizer_path


def test_pieces_cover_all_tokens(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["The", "éa", "cat,", "sat."]) for _ in range(rng.choice([0, 3, 700, 3000, 9000]))) for _ in range(120)]
    texts += [None, "", "word " * 4095]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS start", "'x' AS part")
    rows = pack_documents(docs, tokenizer_path()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(range(len(texts)))
    for i, own in pieces.items():
        ids, at = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2], 0
        for r in sorted(own, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:at], "<u4").tobytes())
        assert at == len(ids)
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 4096
    used = sum(r.length for r in rows)
    assert 4096 * len(sequences) - used < 0.03 * used + 4096


def test_combinations_use_up_a_histogram():
    lengths = np.random.default_rng(1).integers(1, 4096, 5000)
    packed = pack_lengths(lengths)
    assert sorted(i for own in packed for i in own) == list(range(5000))
    assert max(lengths[own].sum() for own in packed) <= 4096
    assert lengths.sum() / (4096 * len(packed)) > 0.97


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path()).isEmpty()
