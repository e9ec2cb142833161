"""Benchmark matches against a search for every window in every document."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from starforge.llm import decontaminate
from starforge.llm.decontaminate import find_contamination
from starforge.llm.fm_index import FMIndex


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    words, hit, found = split(text), set(), set()
    for item, content in items:
        own = split(content)
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[k:k + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_matches_and_spans(spark):
    rng = random.Random(5)
    word = lambda n: [rng.choice(["the", "of", "Été", "x1", "b", "of", "a-b", "ß"]) + rng.choice(["", "", ",", "."]) for _ in range(n)]
    items = [(k, " ".join(word(rng.choice([1, 5, 13, 14, 40])) if k else [])) for k in range(12)] + [(12, None), (5, "the the the the"), (13, "rare")]
    texts = []
    for _ in range(150):
        body = word(rng.choice([3, 30, 300]))
        for _ in range(rng.randrange(3)):
            own = rng.choice(items)[1] or ""
            at = rng.randrange(len(body))
            body[at:at] = own.split()[rng.randrange(3):]
        texts.append(" ".join(body))
    texts += [None, "", "...", "rare", "rare rare " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "2 AS items", "3 AS hits")
    benchmark = spark.createDataFrame([i for i in items if i[1] is None or len(split(i[1])) != 1 or i[1] == "rare"],
                                      "item_id long, text string")
    kept = [tuple(r) for r in benchmark.collect()]
    for pass_bytes in (1 << 20, 100):
        for r in find_contamination(docs, benchmark, pass_bytes=pass_bytes).collect():
            assert (r.n_words, r.n_hit, sorted(r.items), r.contaminated) == brute_force(texts[r.doc_id], kept, 13), r.doc_id
            assert sum(len(split(texts[r.doc_id][s.start:s.end])) for s in r.spans) == r.n_hit


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert not find_contamination(docs, none).first().contaminated
    assert find_contamination(docs.limit(0), none).isEmpty()


def test_index_finds_every_position():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 4, 3000)
    text[-1] = 0
    phrases = rng.integers(1, 5, (50, 4))
    phrase, position = FMIndex(text).find(phrases)
    wanted = {(k, i) for k, p in enumerate(phrases) for i in range(len(text) - 3) if (text[i:i + 4] == p).all()}
    assert len(phrase) == len(wanted) and set(zip(phrase.tolist(), position.tolist())) == wanted


def test_repeated_items_count_once(spark):
    docs = spark.createDataFrame([(1, "one two three four")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "two three"), (7, "two three"), (7, "four"), (8, "two three")], "item_id long, text string")
    for pass_bytes in (1 << 20, 5):
        assert sorted(find_contamination(docs, items, pass_bytes=pass_bytes).first()["items"]) == ["7", "8"]


def test_words_of_many_blocks_take_little_memory():
    text = "some plain words of no benchmark at all " * 50_000
    column = pa.array([text] * 8)
    match = decontaminate._matches(decontaminate.Windows([("a", "a question that nobody asks here")], 13))
    match(column.slice(0, 1))
    tracemalloc.start()
    match(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 11 * len(text) * len(column)
