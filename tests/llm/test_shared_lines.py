"""Shared line removal against counting in plain Python."""

import random
from collections import defaultdict

from starforge.llm.shared_lines import remove_shared_lines


def brute_force(rows, least):
    sites, first = defaultdict(set), {}
    for i, text, site in rows:
        for line in (text or "").split("\n"):
            if line.strip(" ") and site is not None:
                sites[line.strip(" ")].add(site)
                first[line.strip(" ")] = min(i, first.get(line.strip(" "), i))
    out = {}
    for i, text, site in rows:
        lines = [] if text is None else text.split("\n")
        kept = [x for x in lines if len(sites[x.strip(" ")]) < least or first[x.strip(" ")] == i]
        out[i] = (None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_lines_on_many_sites_stay_in_one_document(spark):
    rng = random.Random(2)
    lines = [f"line {k}" for k in range(40)] + ["", " ", "é"]
    rows = [(i, "\n".join(rng.choice(lines[:rng.randint(1, 43)]) for _ in range(rng.randint(1, 12))), f"s{rng.randrange(30)}")
            for i in range(400)]
    rows += [(400, None, "s1"), (401, "", "s1"), (402, "line 0\nline 1", None), (403, " line 0 \n" * 3000, "s2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'x' AS n_removed", "1 AS cuts")
    for least in (10, 25):
        found = remove_shared_lines(docs, least_sites=least)
        assert found.columns == ["doc_id", "text", "source", "cuts", "n_lines", "n_removed"]
        assert {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in found.collect()} == brute_force(rows, least)


def test_long_passages_go_although_one_site_has_a_third_of_the_documents(spark):
    rng = random.Random(3)
    passages = [" ".join("%06x" % rng.getrandbits(24) for _ in range(60)) for _ in range(11)]
    # Passage k is in 10 + k documents.
    texts = [f"{passage}\nown line {k} {copy}" for k, passage in enumerate(passages) for copy in range(10 + k)]
    rows = [(i, text, "large" if i % 3 == 0 else f"s{rng.randrange(19)}") for i, text in enumerate(texts)]
    found = remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    left = "\n".join(r.text for r in found)
    assert [left.count(passage) for passage in passages] == [1] * len(passages)
    assert left.count("own line") == len(rows)


def test_no_documents(spark):
    assert remove_shared_lines(spark.createDataFrame([], "doc_id long, text string, source string")).isEmpty()


def test_texts_under_one_id_lose_only_their_own_shared_lines(spark):
    rows = [(n, "shared by all\nown %d" % n, "site%d" % n) for n in range(12)] + [(12, "mine\nshared by all", "a"), (12, "shared by all\nyours", "b")]
    found = remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(r.text for r in found.where("doc_id = 12").collect()) == ["mine", "yours"]
