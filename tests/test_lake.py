"""Landing area and lake: metadata queries against SQL, ranking, the copy."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakemart.functions.files import category, file_type
from lakemart.operators.ranking import consecutive_ids, rank_within_groups
from lakemart.plans import lake as L
from lakemart.queries import lake as Q
from tests.conftest import duck_rows, rows_of

CASES = [
    (Q.list_landing_files, Q.LIST_LANDING_FILES_SQL),
    (Q.lake_file_types, Q.LAKE_FILE_TYPES_SQL),
    (Q.classify_lake_files, Q.CLASSIFY_LAKE_FILES_SQL),
    (Q.lake_file_counts, Q.LAKE_FILE_COUNTS_SQL),
    (Q.resolve_lake_name_collisions, Q.RESOLVE_LAKE_NAME_COLLISIONS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, sf, query, sql):
    base = os.path.join(data_root, sf)
    assert rows_of(query(spark, base)) == duck_rows(sql, base, ["landing_files"])


def test_file_type_and_category_rules(spark):
    names = ["a.CSV", "a.docx", "a.csv.gz", "README", "report_template.pdf", "tweet_report.txt",
             "notes.txt", "laporan_x.txt", "csv"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r.n: (r.t, r.c) for r in df.select("n", file_type(F.col("n")).alias("t"),
                                              category(F.col("n")).alias("c")).collect()}
    assert got["a.CSV"] == ("csv", None)
    assert got["a.docx"][0] == "others" and got["a.csv.gz"][0] == "others"
    assert got["README"][0] == "others" and got["csv"][0] == "others"
    assert got["report_template.pdf"] == ("pdf", "sensors")
    assert got["tweet_report.txt"][1] == "social"
    assert got["notes.txt"][1] is None
    assert got["laporan_x.txt"][1] == "financial"


def test_rank_within_groups_matches_window_under_skew(spark):
    # One hot group holding most rows, spread over many partitions.
    rows = [("hot", i) for i in range(3000)] + [(f"g{i % 7}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, o long").repartition(13)
    ranked = rank_within_groups(df, ["g"], ["o"], "rk")
    got = {(r.g, r.o): r.rk for r in ranked.collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        for k, (_, o) in enumerate(sorted(r for r in rows if r[0] == g), start=1):
            expected[(g, o)] = k
    assert got == expected


def test_consecutive_ids_are_dense(spark):
    df = spark.createDataFrame([(f"n{i:04d}",) for i in range(500)], "name string").repartition(7)
    ids = consecutive_ids(df, ["name"], "id", start=11).orderBy("name").collect()
    assert [r.id for r in ids] == list(range(11, 511))


def test_three_copies_get_distinct_names(spark):
    t = dt.datetime(2024, 1, 2, 3, 4, 5)
    df = spark.createDataFrame(
        [("a/x.csv", t, 1, b"1"), ("b/x.csv", t, 1, b"2"), ("c/x.csv", t + dt.timedelta(1), 1, b"3")],
        "path string, modified_at timestamp_ntz, size_bytes long, content binary")
    names = {r.path: r.lake_name for r in L.resolve_lake_name_collisions(df).collect()}
    assert names == {"a/x.csv": "x.csv", "b/x.csv": "x_20240102_030405_2.csv",
                     "c/x.csv": "x_20240103_030405_3.csv"}


def test_ingest_copies_bytes_and_reruns_identically(spark, sf_small, tmp_path):
    root = str(tmp_path / "lake")
    first = rows_of(Q.ingest_landing_files(spark, sf_small, root))
    landing = {r.path: bytes(r.content) for r in Q.landing(spark, sf_small).collect()}
    manifest = Q.ingest_landing_files(spark, sf_small, root)
    assert rows_of(manifest) == first
    for r in manifest.collect():
        assert r.status == "copied"
        with open(os.path.join(root, r.lake_path), "rb") as fh:
            assert fh.read() == landing[r.path]
    assert len({r.lake_path for r in manifest.collect()}) == len(landing)
