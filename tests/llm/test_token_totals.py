"""Token totals after inserts, revisions, deletions and repeated batches."""

import os

from starforge.llm import token_totals as tt
from starforge.llm.jobs import document_token_totals
from starforge.llm.tokens import TOKENIZER, token_ids, tokenizer_path
from tests.conftest import data_root

SCHEMA = "doc_id long, source string, lang string, text string"


def totals(spark, path):
    return sorted((tuple(r) for r in tt.token_totals(spark, path).collect()), key=str)


def test_signed_batches(spark, tmp_path):
    path = f"{tmp_path}/totals"
    count = lambda rows: tt.count_tokens(spark.createDataFrame(rows, SCHEMA), tokenizer_path(), "v1")
    first = count([(1, "a", "en", "one two"), (2, "a", "en", "three"), (3, "b", None, None), (4, "b", "fr", "un")])
    second = count([(1, "a", "en", "one two three"), (3, "b", None, None), (4, "b", "es", "un")])
    assert totals(spark, path) == []
    tt.commit_batch(tt.signed_changes(None, first), path, "1")
    tt.commit_batch(tt.signed_changes(None, first), path, "1")
    assert totals(spark, path) == sorted([("a", "en", "v1", 2, 3), ("b", "fr", "v1", 1, 1), ("b", None, "v1", 1, 0)], key=str)
    tt.commit_batch(tt.signed_changes(first, second), path, "2")
    tt.commit_batch(tt.signed_changes(first, second), path, "2")
    assert totals(spark, path) == sorted([("a", "en", "v1", 1, 3), ("b", "es", "v1", 1, 1), ("b", None, "v1", 1, 0)], key=str)


def test_ids_are_those_of_the_whole_text():
    import numpy as np
    import pyarrow as pa
    from tokenizers import Tokenizer

    texts = ["", None, "Hello, World. It's e.g. 3.14.\n\tTabs\xa0and spaces \x1c odd\u0085", "É É ΣΑΣ. ß İ", "a\n\n b..",
             "<|endoftext|> <|ENDOFTEXT|>.x<|startoftext|>y", "don't DON'T 'S x'll.", "日本語。 emoji 👍🏽, ok", "a " * 9000]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text, ids in zip(texts, token_ids(pa.array(texts), tokenizer_path())):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_revised_estimates_leave_exact_totals(spark):
    from tokenizers import Tokenizer

    tokenizer, expected = Tokenizer.from_file(tokenizer_path()), {}
    for r in spark.read.parquet(f"{data_root('sf0.001')}/documents.parquet").collect():
        docs, tokens = expected.get((r.source, r.lang), (0, 0))
        expected[r.source, r.lang] = docs + 1, tokens + len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
    found = document_token_totals(spark, data_root("sf0.001")).collect()
    assert {(r.source, r.lang): (r.docs, r.tokens) for r in found} == expected
    assert len(found) == len(expected) and {r.tokenizer for r in found} == {TOKENIZER.split(".")[0]}
