"""The corpus pipeline and its stages on small texts made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from lakemart.llm import jaccard_join

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(rnd: random.Random, words: int) -> str:
    return " ".join(rnd.choice(["the", "river", "runs", "past", "quiet", "fields", "again", "and"]) + str(rnd.randrange(90)) for _ in range(words))


def _table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], SCHEMA)


def test_one_row_of_each_group_stays(spark):
    rnd = random.Random(1)
    x, y = _prose(rnd, 60), _prose(rnd, 60)
    rows = [(1, x), (1, x), (2, x), (2, y), (3, None), (3, None), (4, y + " more"), (None, x), (5, "")]
    kept = jaccard_join.one_per_group(_table(spark, rows).repartition(3)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([(1, x), (2, y), (3, None), (3, None), (None, x), (5, "")])


def test_rejected_texts_go_and_others_of_their_id_stay(spark, tmp_path):
    rnd = random.Random(2)
    good, bad = [_prose(rnd, 60) for _ in range(150)], "$$$ ### " * 40
    rows = [(i, t) for i, t in enumerate(good)] + [(i, bad + str(i)) for i in range(150, 260)] + [(3, bad + "3"), (None, bad), (7, good[7])]
    docs = _table(spark, rows)
    spark.createDataFrame([(i, int(i < 150)) for i in range(260)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([*enumerate(good), (7, good[7])])


def test_documents_become_batches(spark, tmp_path):
    rnd = random.Random(3)
    shared, texts = _prose(rnd, 70), [_prose(rnd, 80) for _ in range(60)]
    rows = [(i, f"{t} {shared} {t[::-1]}" if i in (4, 9) else t) for i, t in enumerate(texts)]
    rows += [(70, texts[5]), (70, texts[5]), (71, texts[6] + " write to a.b@c.example now"), (72, None), (73, ""), (5, texts[5])]
    for name, docs in (("some", _table(spark, rows)), ("none", _table(spark, []))):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    text = {r["doc_id"]: r["text"] for r in packed}
    assert 70 not in text and 71 not in text and Counter(r["doc_id"] for r in packed)[5] == 1  # near and exact copies
    assert shared in text[4] and shared not in text[9] and texts[9] in text[9]
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
