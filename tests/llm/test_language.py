"""Language identification: held-out accuracy, mixed texts and odd rows."""

import numpy as np
import pyarrow as pa

from starforge.llm.language import CHAIN, LanguageModel, _features, fit_model, identify_languages, train_languages
from starforge.llm.words import HashIndex, text_bytes
from tests.conftest import data_root


def labelled(spark):
    return spark.read.parquet(f"{data_root('sf0.01')}/documents.parquet").select("doc_id", "text", "lang")


def test_held_out_accuracy(spark):
    docs = labelled(spark)
    model = train_languages(docs.where("doc_id % 4 <> 2"))
    found = identify_languages(docs.where("doc_id % 4 = 2 AND lang IS NOT NULL AND length(text) > 50"), model)
    right, total = found.selectExpr("count_if(lang = lang_pred)", "count(1)").first()
    assert total > 100 and right / total > 0.95


def test_words_of_a_mixed_text_follow_its_languages(spark):
    rows = labelled(spark).where("lang IN ('en', 'fr') AND length(text) BETWEEN 500 AND 5000").orderBy("doc_id").collect()
    model = fit_model([r.text for r in rows[20:]], [r.lang for r in rows[20:]])
    english, french = ([" ".join(r.text.split()[-40:]) for r in rows if r.lang == k][:20] for k in ("en", "fr"))
    right = []
    for a, b in zip(english, french):
        words, _ = model.words(*text_bytes(pa.array([f"{a} {b}"])))
        half = len(words) // 2
        right.append((words.argmax(axis=1) == np.repeat([0, 1], [half, len(words) - half])).mean())
    assert np.mean(right) > 0.85


def test_odd_texts(spark):
    model = fit_model(["the cat and the dog " * 30, "le chat et le chien " * 30], ["en", "fr"])
    rows = [None, "", "12 + 3 — 4", "É", "the", "the cat " * 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in range(6)][:3] == ["und"] * 3 and found[3].lang_pred in ("en", "fr")
    assert found[4].lang_pred == found[5].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in found.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = train_languages(docs)
    assert isinstance(model, LanguageModel)
    assert identify_languages(docs, model).first().lang_pred == "und"
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_a_text_does_not_depend_on_its_neighbours():
    model = fit_model(["the cat and the dog " * 30, "le chat et le chien " * 30], ["en", "fr"])
    alone = model.predict(pa.array(["chatdog"]))[1][0].as_py()
    assert abs(model.predict(pa.array(["thethe", "chatdog", "lele"]))[1][1].as_py() - alone) < 1e-6


def test_an_unknown_word_could_be_in_any_language():
    texts = ["the cat and the dog ", "le chat et le chien ", "el gato y el perro ", "die katze und der hund "]
    model = fit_model([t * (9 + 5 * i) for i, t in enumerate(texts)], ["en", "fr", "es", "de"])
    words, _ = model.words(*text_bytes(pa.array(["ქარი", "日本", "한국어", "ไทย", "ኣማርኛ"])))
    # Features are hashed, so one of these words may share some with a known word.
    assert np.median(np.abs(words - 0.25).max(axis=1)) < 1e-3


def test_words_are_judged_by_their_whole_document():
    rng = np.random.default_rng(1)
    model = fit_model(["the cat and the dog " * 30, "le chat et le chien " * 30, "el gato y el perro " * 30],
                      ["en", "fr", "es"])
    model.weights *= 0.2
    known = "the cat le chat el gato xyz qqq".split()
    texts = [" ".join(rng.choice(known, n)) for n in (1, CHAIN, CHAIN + 1, 5 * CHAIN + 7, 3)]
    column = text_bytes(pa.array(texts))
    words, first = model.words(*column)
    scores = _features(*column, HashIndex(model.lexicon))[0].scores(model.weights)
    step = np.exp(model.transition)
    for a, b in zip(first[:-1], first[1:]):
        weight = np.exp(scores[a:b].astype(float))
        forward, backward = [weight[0]], [np.ones(3)]
        for w in weight[1:]:
            x = forward[-1] @ step * w
            forward.append(x / x.sum())
        for w in weight[:0:-1]:
            x = step @ (backward[-1] * w)
            backward.append(x / x.sum())
        expected = np.array(forward) * np.array(backward[::-1])
        assert np.allclose(words[a:b], expected / expected.sum(axis=1, keepdims=True), atol=1e-4)


def test_sample_has_each_text_once_and_long_texts_too(spark, monkeypatch):
    seen = {}
    monkeypatch.setattr("starforge.llm.language.fit_model", lambda texts, labels: seen.update(rows=list(zip(labels, texts))))
    rows = [("en", "the same text")] * 500 + [("fr", "le chat " * 10_000)] + [("es", f"texto {i}") for i in range(40)]
    docs = spark.createDataFrame([*rows, (None, "no label"), ("en", None), ("en", "")], "lang string, text string")
    train_languages(docs, sample_docs=10, sample_chars=1000)
    found = seen["rows"]
    assert [t for k, t in found if k == "en"] == ["the same text"]
    assert [len(t) for k, t in found if k == "fr"] == [1000]
    assert len({t for k, t in found if k == "es"}) == 10 == len([k for k, _ in found if k == "es"])
