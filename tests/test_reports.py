"""Monitoring and dashboard reports against brute force, small made-up tables and each other."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import os
from decimal import Decimal

import duckdb
import pyarrow.parquet as pq
import pytest

from lakemart.plans import jobs as J
from lakemart.plans import key_checks as K
from lakemart.plans import sensors as P
from lakemart.plans import social as SOC
from lakemart.plans.calendar import dim_date
from lakemart.queries import financial, jobs, lake, sales, sensors, social
from lakemart.schemas import WAREHOUSE_TABLES
from lakemart.sources.tables import LEXICON_TABLE, SourceTables, read_table
from lakemart.storage import Layout

DAY = dt.date(2024, 2, 27)


def _summary(spark, rows):
    return spark.createDataFrame([(DAY + dt.timedelta(d), zone, mean, None) for d, zone, mean in rows],
                                 "date date, zone_id string, avg_temperature_c double, avg_humidity_percent double")


def test_gaps_lie_between_measured_days(spark):
    summary = _summary(spark, [(0, "N1", 20.0), (1, "N1", None), (3, "N1", 21.0), (4, "N1", 21.0), (6, "N1", 22.0), (9, "N1", None),
                               (0, "n1", 20.0), (1, "n1", 20.0)])
    got = sorted(tuple(r) for r in P.zone_reading_gaps(summary).collect())
    assert got == [("N1", dt.date(2024, 2, 28), dt.date(2024, 2, 29), 2), ("N1", dt.date(2024, 3, 3), dt.date(2024, 3, 3), 1)]


def test_cold_zones_outside_their_band(spark):
    limits = spark.createDataFrame([("CR1", Decimal("2.10"), Decimal("8.30")), ("FZ1", None, Decimal("-18")), ("N1", Decimal(0), Decimal(1))],
                                   "zone_name string, min_temperature_c decimal(5,2), max_temperature_c decimal(5,2)")
    summary = _summary(spark, [(0, "CR1", 2.1), (1, "CR1", 2.09), (2, "CR1", 8.3), (3, "CR1", 8.31), (4, "CR1", None),
                               (0, "FZ1", -99.0), (1, "FZ1", -17.99), (0, "N1", 30.0), (0, "cr1", 30.0), (0, "CR2", 30.0)])
    got = sorted((r.zone_name, r.avg_temperature_c) for r in P.cold_zone_excursions(summary, limits).collect())
    assert got == [("CR1", 2.09), ("CR1", 8.31), ("FZ1", -17.99)]


def test_redelivered_files_match_brute_force(spark, sf_mid):
    kinds = {r.path: r.category for r in lake.classify_lake_files(spark, sf_mid).collect()}
    copies = collections.defaultdict(list)
    for r in pq.read_table(os.path.join(sf_mid, "landing_files.parquet")).to_pylist():
        if r["path"] in kinds:
            copies[kinds[r["path"]], hashlib.sha256(r["content"]).digest()].append((r["modified_at"], r["path"]))
    expected = {(path, min(files)[1]) for files in copies.values() for _, path in files if path != min(files)[1]}
    assert expected and {(r.path, r.original_path) for r in lake.redelivered_files(spark, sf_mid).collect()} == expected


def test_monthly_sales_add_up_the_stored_fact(spark, sf_small):
    expected = collections.defaultdict(lambda: [Decimal(0), 0])
    for r in sales.fact_sales_rows(spark, sf_small).collect():
        month = expected[r.datekey // 10000, r.datekey // 100 % 100]
        month[0] += r.totalpenjualan
        month[1] += 1
    got = {(r.year, r.month): [r.total_sales, r.line_count] for r in sales.sales_by_month(spark, sf_small).collect()}
    assert got == expected


def test_reconciliation_leads_from_current_lines_to_the_fact(spark, sf_mid):
    rows = sales.reconcile_sales_fact(spark, sf_mid).collect()
    for r in rows:
        assert r.current_total + r.repeat_total + r.vendor_total - r.rejected_total == r.fact_total
    table = lambda name: f"'{os.path.join(sf_mid, name)}.parquet'"
    current = duckdb.sql(f"""
        SELECT year(orderdate), sum(orderqty * (unitprice - unitpricediscount)) FROM (
            SELECT DISTINCT ON (salesorderdetailid) * FROM {table('raw_salesorderdetail')} ORDER BY salesorderdetailid, modifieddate DESC)
        JOIN {table('raw_salesorderheader')} USING (salesorderid) GROUP BY 1""").fetchall()
    assert {r.year: r.current_total for r in rows} == dict(current)
    by_year = collections.Counter()
    for r in sales.sales_by_month(spark, sf_mid).collect():
        by_year[r.year] += r.total_sales
    assert {r.year: r.fact_total for r in rows} == by_year


def test_dashboard_answers_from_the_stored_warehouse(spark, sf_small, tmp_path):
    root = str(tmp_path / "warehouse")
    jobs.build_sales_mart(spark, sf_small, root)
    jobs.build_lake_marts(spark, sf_small, root)
    rows = jobs.dashboard_reports(spark, root).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, jobs.dashboard_reports(spark, root).collect()))
    got = lambda report: collections.Counter((r.label, r.report_date, r.value) for r in rows if r.report == report)
    assert got("sales") == collections.Counter((r.product_category, None, r.total_sales) for r in sales.sales_by_product(spark, sf_small).collect())
    assert got("revenue") == collections.Counter((r.company_name, r.report_date, Decimal(r.revenue))
                                                 for r in financial.select_competitors(spark, sf_small).collect())
    assert got("words") == collections.Counter((r.word, None, Decimal(r.frequency)) for r in social.word_cloud_terms(spark, sf_small).collect())
    zones = {r.zone_name: r.latest_date for r in sensors.latest_zone_temperatures(spark, sf_small).collect()}
    assert zones and {label: day for label, day, _ in got("temperature")} == zones


def test_failed_source_copy_stops_the_sales_mart(spark, sf_small, tmp_path):
    class WithoutStores(SourceTables):
        def __getitem__(self, name):
            return super().__getitem__("no_such_table" if name == "raw_store" else name)

    layout = Layout(str(tmp_path / "partial"))
    with pytest.raises(RuntimeError, match="raw_store"):
        J.build_sales_mart(spark, WithoutStores(spark, sf_small), layout)
    assert not os.path.exists(layout.warehouse("fact_sales"))


def test_lake_key_violations_are_counted_exactly(spark):
    rows = {"fact_warehouse_temperature": [(1, 20240227, 1, 2.0, None), (2, 20240227, 1, 2.0, None), (2, 20240228, 7, 2.0, None), (3, 20990101, None, 2.0, None)],
            "dim_warehouse_zone": [(1, "N1"), (1, "N1"), (2, "n1")]}
    tables = {name: spark.createDataFrame(rows.get(name, []), WAREHOUSE_TABLES[name]) for name in K.LAKE_IDS}
    tables["dim_date"] = dim_date(spark)
    assert sorted(tuple(r) for r in K.check_lake_fact_keys(tables).collect()) == [
        ("dim_warehouse_zone", "zone_id", "primary", "1", 2), ("dim_warehouse_zone", "zone_name", "unique", "N1", 2),
        ("fact_warehouse_temperature", "datekey", "foreign", "20990101", 1), ("fact_warehouse_temperature", "fact_temp_id", "primary", "2", 2),
        ("fact_warehouse_temperature", "zone_id", "foreign", "7", 1)]


def test_posts_are_dated_by_their_own_stamp(spark, sf_mid):
    """The posts are made up for the test."""
    text = "2024-03-01 10:00:00 - a\n2024-02-30 10:00:00 - b\n 2024-03-01 10:00:00 - c\nd 2024-03-01 10:00:00 - d\n2024-03-02 23:59:59 - e\n\n"
    cells = "created_at,tweet_text\n2024-03-01 00:00:00,x\n2024-03-01 00:00:00 ,y\n2024-03-01,z\n2024-03-01 00:00:00,\n"
    files = spark.createDataFrame([("a/tweets_2020-01-01.txt", None, text.encode()), ("a/tweets.csv", None, cells.encode()),
                                   ("b/tweets.csv", None, b"tweet_text\nno stamp\n")], "path string, modified_at timestamp_ntz, content binary")
    posts = SOC.nonblank_posts(SOC.posts_with_written_dates(files))
    got = {r.written_date: r.post_count for r in SOC.sentiment_by_written_date(posts, read_table(spark, sf_mid, LEXICON_TABLE)).collect()}
    assert got == {dt.date(2024, 3, 1): 2, dt.date(2024, 3, 2): 1, None: 6}


def test_written_dates_cover_all_posts(spark, sf_mid):
    days = social.sentiment_by_written_date(spark, sf_mid).collect()
    assert sum(r.post_count for r in days) == social.nonblank_posts(spark, sf_mid).count()
    assert len(days) > 1 and all(r.positive_count + r.negative_count <= r.post_count for r in days)
