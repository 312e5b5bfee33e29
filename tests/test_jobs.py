"""End-to-end jobs: reruns and restarts give the tables of one uninterrupted run."""

from __future__ import annotations

import datetime as dt

import pytest

from lakemart.plans import jobs as J
from lakemart.sources.tables import LANDING_TABLE, LEXICON_TABLE, SourceTables, read_table
from lakemart.storage import Layout, published

AS_OF = dt.date(2026, 4, 1)


def _counts(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_sales_mart_rerun_is_stable(spark, sf_small, tmp_path):
    layout = Layout(str(tmp_path / "wh"))
    tables = SourceTables(spark, sf_small)
    first = _counts(J.build_sales_mart(spark, tables, layout))
    second = _counts(J.build_sales_mart(spark, tables, layout))
    assert first == second
    assert first["dim_date"][0] >= 5844
    snapshot = J.snapshot_source_tables(spark, tables, layout).collect()
    assert all(r.status == "ok" for r in snapshot) and len(snapshot) == 11


@pytest.mark.parametrize("stop_after", ["stage_social", "load_sensors"])
def test_lake_marts_restart_equals_single_run(spark, sf_small, tmp_path, stop_after):
    landing = read_table(spark, sf_small, LANDING_TABLE)
    lexicon = read_table(spark, sf_small, LEXICON_TABLE)
    single = Layout(str(tmp_path / "single"))
    report = _counts(J.build_lake_marts(spark, landing, lexicon, single, AS_OF))
    restarted = Layout(str(tmp_path / "restarted"))
    with pytest.raises(J.StopRequested):
        J.build_lake_marts(spark, landing, lexicon, restarted, AS_OF, stop_after=stop_after)
    again = _counts(J.build_lake_marts(spark, landing, lexicon, restarted, AS_OF))
    assert again == report
    for name in ("dim_warehouse_zone", "dim_company", "dim_sentiment_category"):
        a = sorted(tuple(r)[:2] for r in spark.read.parquet(single.warehouse(name)).collect())
        b = sorted(tuple(r)[:2] for r in spark.read.parquet(restarted.warehouse(name)).collect())
        assert a == b, name


def test_readers_see_finished_refreshes_only(spark, sf_small, tmp_path):
    root, tables, landing = str(tmp_path / "full"), SourceTables(spark, sf_small), read_table(spark, sf_small, LANDING_TABLE)
    early = landing.where("modified_at < timestamp_ntz'2025-01-01'")
    first = _counts(J.refresh_warehouse(spark, tables, early, root, AS_OF))
    assert len(first) == 13 and first["dim_sentiment_category"] == (3,) and first["dim_date"][0] >= 5844
    old = published(spark, root)
    with pytest.raises(J.StopRequested):
        J.refresh_warehouse(spark, tables, landing, root, AS_OF, stop_after="load_sensors")
    assert published(spark, root).root == old.root and _counts(J.warehouse_counts(spark, old)) == first
    second = _counts(J.refresh_warehouse(spark, tables, landing, root, AS_OF))
    new = published(spark, root)
    assert _counts(J.warehouse_counts(spark, new)) == second and second["fact_warehouse_temperature"] > first["fact_warehouse_temperature"]
    assert spark.read.parquet(old.manifest).count() == early.count() < spark.read.parquet(new.manifest).count() == landing.count()


def test_create_tables_is_idempotent(spark, tmp_path):
    layout = Layout(str(tmp_path / "new"))
    J.create_tables(spark, layout)
    J.create_tables(spark, layout)
    seeds = sorted(tuple(r) for r in spark.read.parquet(layout.warehouse("dim_sentiment_category")).collect())
    assert seeds == [(1, "Positive"), (2, "Negative"), (3, "Neutral")]
    assert spark.read.parquet(layout.warehouse("fact_sales")).count() == 0


def test_union_by_name_and_parameterized_sql(spark):
    from lakemart.operators.sets import union_by_name
    from lakemart.sources.tables import run_sql
    a = spark.createDataFrame([(1, "x")], "id long, a string")
    b = spark.createDataFrame([(2, 3.0)], "id long, b double")
    stacked = union_by_name([a, b])
    assert sorted(stacked.columns) == ["a", "b", "id"] and stacked.count() == 2
    out = run_sql(spark, "SELECT id FROM t WHERE id > :low", {"t": stacked}, {"low": 1}).collect()
    assert [r.id for r in out] == [2]
