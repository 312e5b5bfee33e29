"""Searches and runs against brute-force versions on small texts and vectors made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lakemart.llm import lexical_search, periodic_runs, vector_search
from lakemart.llm.top_matches import TopMatches

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
EXTRA = "id string, query int, score string, rank int"  # names that the operators use themselves


def _terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _best_documents(docs, items, k):
    """Every document scored for every item, straight from the definition."""
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(_terms(text))
    rows = []
    for item, terms in wanted.items():
        scored = []
        for doc, own in counts:
            if doc is None or not own:
                continue
            damping = 100 - 90 + 90 * own.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10 ** 9 * own[t] // (1000 * own[t] + 8 * damping))
                        for t in terms if own[t])
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return rows


def _key(row):
    return tuple((v is None, v) for v in row)


@pytest.fixture(scope="module")
def corpus():
    rnd = random.Random(4)
    words = ["Alpha", "beta", "gamma-ray", "ÉCOLE", "école", "x1", "the", "of", "漢字", "co_op", "naïve"]
    docs = [(i, rnd.choice(" ,\n\x85").join(rnd.choices(words, range(1, 12), k=rnd.randrange(1, 40)))) for i in range(120)]
    docs += [(200, docs[3][1]), (201, docs[3][1]), (7, docs[7][1]), (7, "beta again"), (None, "alpha alpha x1"), (300, None), (301, ""), (302, "... !?"),
             (303, "x1 " * 30000)]
    items = [(1, "ALPHA beta beta"), (2, "École, 漢字!"), (3, None), (4, ""), (5, "unseen"), (6, "the of x1"), (6, "naïve"), (None, "gamma"), (7, "the")]
    return docs, items


@pytest.mark.parametrize("block", [1 << 24, 10])
def test_search_equals_scoring_every_document(spark, corpus, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "MOST_ITEM_BYTES", block)
    docs, items = corpus
    table = spark.createDataFrame([(*d, "x", 1, "y", 2) for d in docs], f"doc_id long, text string, {EXTRA}").repartition(6)
    found = lexical_search.search(table, spark.createDataFrame(items, "item_id long, text string"), k=4)
    assert sorted(map(tuple, found.collect()), key=_key) == sorted(_best_documents(docs, items, 4), key=_key)


def _all_runs(words, least):
    """Every period tried at every place; only smallest periods count."""
    found = {}
    for period in range(len(words) // 2, 0, -1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= max(period, least - period):
                found[start, end + period - start] = period
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_trying_every_period():
    rnd = random.Random(2)
    for _ in range(3000):
        words = [b"%d" % rnd.randrange(rnd.choice([1, 2, 3, 5])) for _ in range(rnd.randrange(60))]
        if words and rnd.random() < 0.5:  # a periodic tail
            start, period = rnd.randrange(len(words)), rnd.randrange(1, 9)
            words = words[:start] + [words[start + (i - start) % min(period, len(words) - start)] for i in range(start, len(words))]
        least = rnd.choice([2, 7, 12])
        assert periodic_runs.find_runs(words, least) == _all_runs(words, least)


def test_texts_collapse_to_one_period(spark):
    texts = ["a b c " * 5 + "end", "no repeats here", None, "", " \n", "é " * 50000, "a b c " * 5 + "end"]
    rows = [(i or None, t, "x", 1, "y", 2) for i, t in enumerate(texts)]
    found = periodic_runs.periodic_runs(spark.createDataFrame(rows, f"doc_id long, text string, {EXTRA}").repartition(3))
    got = sorted(((r["id"], r["n_words"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in found.collect()), key=lambda r: r[0] or 0)
    assert got == [(None, 16, [(0, 15, 3)], "a b c end"), (1, 3, [], "no repeats here"), (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""),
                   (5, 50000, [(0, 50000, 1)], "é"), (6, 16, [(0, 15, 3)], "a b c end")]


@pytest.mark.parametrize("block", [1 << 13, 7])
def test_vector_search_equals_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", block)
    monkeypatch.setattr(vector_search, "CANDIDATES_AT_ONCE", 16)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(5, 20)) * 4
    vectors = [(i, (centres[i % 5] + rng.normal(size=20)).tolist()) for i in range(300)]
    vectors += [(400, vectors[10][1]), (401, vectors[10][1]), (402, [0.0] * 20), (403, [1.0, 2.0]), (405, [2.0, 1.0]), (404, [1e6] * 20)]
    left_out = [(410, None), (420, []), (430, [None] * 20), (440, [math.nan] * 20), (450, [math.inf] + [0.0] * 19), (None, vectors[0][1])]
    table = spark.createDataFrame([(*v, "x", 1, "y", 2) for v in vectors + left_out], f"vec_id long, embedding array<double>, {EXTRA}").repartition(5)
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors]
    expected = []
    for query, own in whole:
        if query % 10 == 0 or query > 400:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in whole if i != query and len(v) == len(own))
            expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    found = vector_search.nearest_vectors(table, table.where("vec_id % 10 = 0 or vec_id > 400"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_top_matches_prefer_small_ids(monkeypatch):
    monkeypatch.setattr(TopMatches, "PENDING", 3)
    best = TopMatches(2, 2)
    for doc in (9, 4, 7, 1):
        best.add(np.array([0, 1]), np.full(2, doc), np.array([5, doc]))
    assert best.frame().values.tolist() == [[0, 1, 5], [0, 4, 5], [1, 9, 9], [1, 7, 7]]


def test_empty_tables_have_no_matches(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    some = spark.createDataFrame([(1, [1.0])], vectors.schema)
    results = [lexical_search.search(docs, items), lexical_search.search(items.toDF("doc_id", "text"), items.where("item_id < 0")), periodic_runs.periodic_runs(docs),
               vector_search.nearest_vectors(vectors, some), vector_search.nearest_vectors(some, vectors)]
    assert [r.count() for r in results] == [0] * len(results)
