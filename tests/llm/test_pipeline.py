"""Every stage of the corpus pipeline on documents with null ids, odd texts and repeated rows."""

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = " ".join(f"question{k}" for k in range(20))
ENGLISH = [f"the river and the old mill number {k} of the town were quiet on that long evening in the valley" for k in range(30)]
GERMAN = [f"der fluss und die alte mühle nummer {k} der stadt waren an jenem langen abend im tal sehr ruhig" for k in range(30)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t)) for i, t, lang, source in rows], SCHEMA)


def kept(df):
    return sorted((str(r.doc_id), r.text) for r in df.collect())


def test_only_documents_in_a_language_stay(spark, root):
    rows = [(k, t, lang, "s") for lang, texts in (("en", ENGLISH), ("de", GERMAN)) for k, t in enumerate(texts)]
    odd = [(None, ENGLISH[0], None, None), (None, ENGLISH[0], None, None), (7, GERMAN[3], None, "s")]
    lost = [(90, None, "en", "s"), (91, "", "en", "s"), (92, "12 ... 34", "en", "s")]
    found = pipeline.keep_known_languages(spark, documents(spark, rows + odd + lost), root)
    assert kept(found) == sorted((str(i), t) for i, t, *_ in rows + odd)


def test_shared_lines_are_cut_and_others_stay(spark, root):
    rows = [(k, f"own {k}\nterms of use", "en", f"site{k}") for k in range(10)]
    odd = [(None, "terms of use\nx", "en", "a"), (3, "third\nterms of use", "en", "b"), (20, "terms of use", "en", "c"), (21, "", "en", "c")]
    found = kept(pipeline.cut_shared_lines(spark, documents(spark, rows + odd), root))
    assert found == sorted([("0", rows[0][1]), *[(str(k), f"own {k}") for k in range(1, 10)], ("None", odd[0][1]), ("3", "third"), ("21", "")])


def test_one_document_of_each_group_stays_and_all_without_an_id(spark, root):
    rows = [(1, ENGLISH[1], "en", "a"), (2, ENGLISH[1], "en", "a"), (3, GERMAN[1], "de", "b"), (None, ENGLISH[1], "en", "a"),
            (None, GERMAN[2], "de", "a"), (4, None, None, None), (5, "", None, None)]
    found = pipeline.keep_one_of_each_group(spark, documents(spark, rows), root)
    assert kept(found) == sorted((str(i), t) for i, t, *_ in rows if i != 2)


def test_only_contaminated_documents_go(spark, root):
    rows = [(1, ITEM, "en", "a"), (1, ITEM, "en", "a"), (None, ITEM + " more", "en", "a"), (2, "clean", "en", "a"), (None, "clean", "en", "a"), (3, None, None, None)]
    found = pipeline.drop_benchmark_copies(spark, documents(spark, rows), root)
    assert kept(found) == sorted((str(i), t) for i, t, *_ in rows[3:])


def test_every_document_is_packed(spark, root):
    rows = [(1, "one two", "en", "a"), (None, "three", "en", "a"), (2, None, None, None), (3, "long " * 5000, "en", "b")]
    found = pipeline.pack(spark, documents(spark, rows), root).collect()
    assert {r.doc_id for r in found} == {1, None, 2, 3} and sum(r.length for r in found) == 3 + 2 + 1 + 5001


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES], ids=[name for name, _ in pipeline.STAGES])
def test_no_documents(spark, root, stage):
    assert stage(spark, documents(spark, []), root).isEmpty()
