"""Tables that grow batch by batch: any cut into batches gives the same tables, and a batch loaded again adds nothing."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakemart.merged_table import MergedTable
from lakemart.plans import sensors as SENS
from lakemart.plans.lake_batches import BATCHED_FACTS, LakeBatches
from lakemart.plans.late_sales import LateSales, last_arrival
from lakemart.queries import jobs
from lakemart.sources.tables import LANDING_TABLE, LEXICON_TABLE, SALES_SOURCE_TABLES, SourceTables, read_table
from lakemart.storage import Layout

from .conftest import duck_rows, rows_of


def _stored(batches: LakeBatches) -> dict:
    """All facts by the names of their members, and the ids of the members."""
    out = {}
    for fact, dim in zip(BATCHED_FACTS, ("dim_warehouse_zone", "dim_sentiment_category", "dim_company")):
        members = batches.dimension(dim)
        out[dim] = rows_of(members.select(members.columns[:2]))
        out[fact] = Counter(rows_of(batches.facts(fact).drop(BATCHED_FACTS[fact][1])))
    return out


def test_lake_batches_don_t_depend_on_the_cut(spark, sf_small, tmp_path):
    landing, lexicon = read_table(spark, sf_small, LANDING_TABLE), read_table(spark, sf_small, LEXICON_TABLE)
    whole, parts = LakeBatches(spark, Layout(f"{tmp_path}/whole")), LakeBatches(spark, Layout(f"{tmp_path}/parts"))
    whole.load(landing, lexicon)
    parts.load(landing.where("modified_at < timestamp_ntz'2024-03-01'"), lexicon)
    early = parts.report().count()
    parts.load(landing, lexicon)
    assert _stored(parts) == _stored(whole) and 0 < early < parts.report().count()
    report = rows_of(whole.report())
    whole.load(landing, lexicon)
    assert rows_of(whole.report()) == report
    # One month alone, summed up by the daily report.
    month = landing.where("date_format(modified_at, 'yyyy-MM') = '2023-01'")
    expected = rows_of(SENS.daily_sensor_summary(SENS.sensor_files(month)).select("avg_temperature_c", "avg_humidity_percent"))
    assert rows_of(whole.facts("fact_warehouse_temperature").where("batch_month = '2023-01'").select("avg_temperature_c", "avg_humidity_percent")) == expected != []


def test_a_batch_that_broke_off_is_written_afresh(spark, sf_small, tmp_path, monkeypatch):
    landing, lexicon = read_table(spark, sf_small, LANDING_TABLE), read_table(spark, sf_small, LEXICON_TABLE)
    batches = LakeBatches(spark, Layout(str(tmp_path)))
    with monkeypatch.context() as broken:
        broken.setattr(LakeBatches, "_load_financials", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            batches.load(landing, lexicon)
    batches.load(landing, lexicon)
    per_day = batches.facts("fact_warehouse_temperature").groupBy("batch_month", "datekey", "zone_id").count()
    assert per_day.where("count > 1").isEmpty() and not per_day.isEmpty()
    assert batches.facts("fact_financial").count() > 0


def test_merged_table_keeps_the_latest_row_of_each_key(spark, tmp_path):
    rnd = random.Random(3)
    rows = [(rnd.randrange(60) if rnd.random() < 0.97 else None, rnd.randrange(9), rnd.choice(["a", "b", None])) for _ in range(400)]
    expected = {}
    for key, version, value in rows:
        if key is not None:
            expected[key] = max(expected.get(key, (-1, "")), (version, value or ""))
    table = MergedTable(spark, str(tmp_path), "id bigint, version int, value string", "id", "version", rows_per_part=16)
    assert table.read().isEmpty()
    for low, high in [(0, 4), (4, 5), (5, 9), (0, 9), (20, 30)]:
        batch = [r for r in rows if low <= r[1] < high]
        table.merge(spark.createDataFrame(batch, "id long, version int, value string"))
    assert {r["id"]: (r["version"], r["value"] or "") for r in table.read().collect()} == expected
    assert table.read().count() == len(expected)
    versions = table._parts()
    table.merge(spark.createDataFrame([(3, 99, "new")], "id long, version int, value string"))
    assert {p for p, v in table._parts().items() if versions[p] != v} == {0}  # other parts are left alone


def test_merging_many_batches_writes_each_row_a_few_times(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "id bigint, version int", "id", "version")
    for month in range(1, 9):  # 100 new keys and the 10 first ones again
        table.merge(spark.range(100 * month, 100 * month + 100).union(spark.range(100, 110)).select("id", F.lit(month).alias("version")))
    assert rows_of(table.read()) == sorted([(i, 8 if i < 110 else i // 100) for i in range(100, 900)], key=repr)
    assert spark.read.option("recursiveFileLookup", "true").parquet(table.rows_path).count() < 3 * 8 * 110


def test_current_order_lines_equal_their_sql(spark, sf_small):
    assert rows_of(jobs.merge_corrected_order_lines(spark, sf_small)) == duck_rows(jobs.CURRENT_ORDER_LINES_SQL, sf_small, ["raw_salesorderdetail"]) != []


def test_late_sales_wait_for_their_dimensions(spark, sf_small, tmp_path):
    tables = SourceTables(spark, sf_small)
    expected = duck_rows(jobs.LATE_SALES_SQL, sf_small, list(SALES_SOURCE_TABLES))
    sales = LateSales(spark, Layout(str(tmp_path)))
    sales.load(tables, "2023-05")
    waiting = sales.waiting().count()
    loaded = sales.facts().count()
    assert waiting > 0 and sales.waiting().where(F.size("missing_keys") == 0).isEmpty()
    sales.load(tables, "2023-05")
    assert (sales.waiting().count(), sales.facts().count()) == (waiting, loaded)
    sales.load(tables, last_arrival(tables))
    assert rows_of(sales.report()) == expected
    assert sales.facts().groupBy("factid").count().where("count > 1").isEmpty()
