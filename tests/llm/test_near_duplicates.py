"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np

from starforge.llm import near_duplicates as near_duplicates_module
from starforge.llm.near_duplicates import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    changed = True
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_groups_match_all_pairs(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(4))
    rows, passage = [], " ".join(word() for _ in range(60))
    for family in range(12):
        base = [word() for _ in range(rng.choice([6, 40, 150, 400]))]
        for copy in range(rng.choice([1, 2, 5, 25])):
            own = list(base)
            for _ in range(rng.randrange(1 + len(base) // 60)):
                own[rng.randrange(len(own))] = word()
            rows.append(" ".join(own))
    # Many texts that share a passage but little else.
    rows += [passage + " " + " ".join(word() for _ in range(40)) for _ in range(60)]
    rows += [None, "", " \t\n", "One", "one", "ONE two", "É é", "a b c d", "a b c d e", "x " * 5000, "x " * 4000]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "true AS kept", "'x' AS set_id")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == brute_force(rows)


def test_copies_are_found_in_a_crowd_that_shares_a_long_passage(spark):
    rng = random.Random(5)
    words = lambda n: ["%08x" % rng.getrandbits(32) for _ in range(n)]
    passage, texts, pairs = words(169), [], 100
    for _ in range(pairs):
        own = words(35)
        texts += [passage + own, passage + own[:9] + words(26)]
    texts += [passage + words(35) for _ in range(2500)]
    # Any two share 70% of their runs, and the two of a pair 77%.
    order = rng.sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in zip(order, texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    expected = {i: min(order[k - k % 2:k - k % 2 + 2]) if k < 2 * pairs else i for k, i in enumerate(order)}
    assert found == expected


def test_pages_of_one_template_lose_no_link(spark, monkeypatch):
    """Crowds of half-alike pages, with shingles common enough to be dealt into blocks."""
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 50)
    rng = random.Random(7)
    words = lambda n: ["%08x" % rng.getrandbits(32) for _ in range(n)]
    frame, fields, texts = words(140), [words(12) for _ in range(40)], []
    for _ in range(1500):
        page = frame + [w for f in rng.sample(fields, 4) for w in f] + words(rng.randrange(8))
        texts.append(" ".join(page))
    rows = list(enumerate(texts))
    sets = [shingles(t) for t in texts]
    number = {s: k for k, s in enumerate(set().union(*sets))}
    has = np.zeros((len(sets), len(number)), np.float32)
    for i, s in enumerate(sets):
        has[i, [number[x] for x in s]] = 1
    both, size = has @ has.T, has.sum(axis=1)
    linked, root = 100 * both >= 75 * (size[:, None] + size[None, :] - both), np.arange(len(sets))
    while True:
        least = np.where(linked, root[None, :], len(sets)).min(axis=1)
        if (least == root).all():
            break
        root = least
    assert 300 < len(set(root.tolist())) < 1450
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(root.tolist()))


def test_lower_similarity_finds_its_pairs(spark):
    rng = random.Random(6)
    words = lambda n: ["%08x" % rng.getrandbits(32) for _ in range(n)]
    texts = []
    for _ in range(100):
        own = words(104)
        texts += [own, own[:75] + words(29)]
    # The two of a pair share 55% of their runs.
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, least_percent=50).collect()}
    assert found == {i: i - i % 2 for i in range(200)}


def test_empty_table_null_ids_and_repeated_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
    rows = [(None, "a b c"), (None, "a b c"), (3, "a b c"), (3, "a b c"), (5, "a b c")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or -1, r.component_id, r.kept) for r in found), key=str) == [
        (-1, None, True), (-1, None, True), (3, 3, True), (3, 3, True), (5, 3, False)]
