"""Social posts: line and CSV reading, tokens, top words, word counts, sentiment rules."""

from __future__ import annotations

import collections
import csv
import datetime as dt
import io
import os
import unicodedata
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakemart.functions.sentiment import sentiment_category, sentiment_score
from lakemart.functions.text import format_word_counts, parse_word_counts, tokenize, with_top_words
from lakemart.queries import social as Q

SENSOR_WORDS = ("sensor", "gudang", "pendingin", "warehouse", "temp")
SOCIAL_WORDS = ("tweet", "social_media", "socmed")
CUT = set("‘’“”.,;:!?()[]\"…")


def _python_posts(base):
    table = pq.read_table(os.path.join(base, "landing_files.parquet")).to_pandas()
    lines, cells = {}, {}
    for _, r in table.iterrows():
        name = r.path.rsplit("/", 1)[-1].lower()
        if any(w in name for w in SENSOR_WORDS) or not any(w in name for w in SOCIAL_WORDS):
            continue
        ext = name.rsplit(".", 1)[-1] if "." in name else ""
        try:
            text = bytes(r.content).decode("utf-8")
        except UnicodeDecodeError:
            continue
        if ext == "txt":
            for i, line in enumerate(text.splitlines(), 1):
                lines[(r.path, i)] = line
        elif ext == "csv":
            records = [x for x in csv.reader(io.StringIO(text, newline="")) if x]
            if records and "tweet_text" in records[0]:
                j = records[0].index("tweet_text")
                for i, rec in enumerate(records[1:], 1):
                    if j < len(rec) and rec[j] != "":
                        cells[(r.path, i)] = rec[j]
    return lines, cells


def _python_tokens(text):
    pieces, cur = [], ""
    for ch in text:
        if ch.isspace() or ch in CUT or unicodedata.category(ch).startswith("S"):
            pieces.append(cur)
            cur = ""
        else:
            cur += ch
    pieces.append(cur)
    out = []
    for p in pieces:
        p = p.lower()
        while p and not (p[0].isalpha() or unicodedata.category(p[0]) == "Nd"):
            p = p[1:]
        while p and not (p[-1].isalpha() or unicodedata.category(p[-1]) == "Nd"):
            p = p[:-1]
        if "'" in p:
            before = p.split("'", 1)[0]
            if p[len(before) - 1:len(before) + 2] == "n't":
                before = before[:-1]
            p = before
        if len(p) >= 3 and p.isalpha():
            out.append(p)
    return out


def _python_top(tokens):
    return list(collections.Counter(tokens).most_common(10))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_posts_tokens_and_counts_match_python(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    lines, cells = _python_posts(base)
    assert {(r.path, r.line_no): r.text for r in Q.read_post_text_lines(spark, base).collect()} == lines
    assert {(r.path, r.record_no): r.tweet_text for r in Q.read_post_csv_column(spark, base).collect()} == cells
    posts = {k: v for k, v in {**lines, **cells}.items() if v.strip() != "" and not v.isspace()}
    got_tokens = {(r.path, r.post_no): list(r.tokens) for r in Q.post_tokens(spark, base).collect()}
    expected_tokens = {k: _python_tokens(v) for k, v in posts.items()}
    assert got_tokens == expected_tokens
    got_top = {(r.path, r.post_no): [(w.word, w["count"]) for w in r.top_words]
               for r in Q.post_top_words(spark, base).collect()}
    assert got_top == {k: _python_top(v) for k, v in expected_tokens.items()}
    counts = collections.Counter(w for v in expected_tokens.values() for w, _ in _python_top(v))
    assert {r.word: r.post_count for r in Q.word_post_counts(spark, base).collect()} == dict(counts)


def test_approx_top_words_bound(spark, sf_mid):
    exact = {r.word: r.post_count for r in Q.word_post_counts(spark, sf_mid).collect()}
    n = sum(exact.values())
    c = sorted(exact.values(), reverse=True)[99] if len(exact) >= 100 else 0
    approx = {r.word: r.post_count_estimate for r in Q.approx_top_post_words(spark, sf_mid).collect()}
    assert len(approx) <= 100
    assert all(exact[w] <= e <= exact[w] + 0.001 * n for w, e in approx.items())
    assert all(w in approx for w, t in exact.items() if t > c + 0.001 * n)


def test_tokenizer_rules(spark):
    # Made-up post text for the test.
    df = spark.createDataFrame([("Couldn't ride; don't care, #Acme top-notch They've isn’t @rider12 2024 brand'",)], "t string")
    assert df.select(tokenize(F.col("t"))).first()[0] == ["could", "ride", "care", "acme", "they", "isn", "brand"]


def test_top_words_ties_and_once_per_post(spark):
    df = spark.createDataFrame([(["b", "a", "b", "c", "a"],), ([],)], "tokens array<string>")
    out = with_top_words(df, F.col("tokens"), "top").select(format_word_counts(F.col("top")).alias("j")).collect()
    assert [r.j for r in out] == ["[('b', 2), ('a', 2), ('c', 1)]", "[]"]
    parsed = spark.createDataFrame([(out[0].j,)], "j string").select(parse_word_counts(F.col("j"))).first()[0]
    assert [(x.word, x["count"]) for x in parsed] == [("b", 2), ("a", 2), ("c", 1)]


def test_sentiment_rules(spark):
    # Made-up lexicon and posts.
    lexicon = spark.createDataFrame(
        [("good", Decimal("0.7"), Decimal("0.5")), ("bad", Decimal("-0.7"), None), ("plain", Decimal("0"), None),
         ("Bad", Decimal("1"), None), ("not", None, Decimal("-0.5")), ("very", None, Decimal("1.3")),
         ("can't", None, Decimal("-0.5")), ("faint", Decimal("0.1"), None), ("void", None, None)],
        "word string, polarity decimal(5,4), intensity decimal(5,4)")
    expected = {"Not good!": -0.4375, "good": 0.7, "very, very good!!": 1.0, "not very BAD": 0.455, "not so good": 0.7,
                "good! bad": 0.0875, "plain good": 0.35, "can’t good": -0.35, "void good": 0.7, "not void good": 0.7,
                "goodness": 0.0, "": 0.0, "! good": 0.7, "faint": 0.1, "good_bad": 0.0}
    df = spark.createDataFrame([*[(t,) for t in expected], (None,)], "t string")
    got = {r.t: r.s for r in df.select("t", sentiment_score(F.col("t"), lexicon).alias("s")).collect()}
    assert got == pytest.approx({**expected, None: 0.0}, abs=1e-12)


def test_sentiment_by_brand_counts_a_post_once_per_brand(spark, sf_mid):
    terms = pq.read_table(os.path.join(sf_mid, "brand_terms.parquet")).to_pylist()
    scores = {(r.path, r.post_no): r.sentiment_score for r in Q.post_sentiment(spark, sf_mid).collect()}
    found = collections.defaultdict(list)
    for r in Q.post_tokens(spark, sf_mid).collect():
        for brand in {t["brand"] for t in terms if t["term"].lower() in r.tokens}:
            found[brand].append(scores[r.path, r.post_no])
    got = {r.brand: (r.post_count, r.mean_sentiment) for r in Q.sentiment_by_brand(spark, sf_mid).collect()}
    assert found and got.keys() == found.keys()
    for brand, values in found.items():
        assert got[brand] == (len(values), pytest.approx(sum(values) / len(values)))


def test_categories(spark):
    df = spark.createDataFrame([(0.1,), (-0.1,), (0.1001,), (None,), (-0.2,)], "s double")
    got = [r.c for r in df.select(sentiment_category(F.col("s")).alias("c")).collect()]
    assert got == ["Neutral", "Neutral", "Positive", "Neutral", "Negative"]


def test_staging_constants_and_facts(spark, sf_mid):
    staged = Q.stage_social_posts(spark, sf_mid, as_of=dt.date(2026, 4, 1))
    row = staged.agg(F.countDistinct("date_processed"), F.countDistinct("original_filename"),
                     F.count(F.lit(1))).first()
    assert tuple(row) == (1, 1, Q.nonblank_posts(spark, sf_mid).count())
    facts = Q.load_sentiment_facts(spark, sf_mid).collect()
    assert sum(f.tweet_count for f in facts) == row[2]
    assert all(len(f.top_words_json) <= 50 for f in facts)
