"""Reports on current order lines, on the stored warehouse, across areas, and on the newest company figures."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakemart.plans import financial as FIN
from lakemart.plans import social as SOC
from lakemart.queries import financial, jobs, sales, sensors, social
from lakemart.sources.tables import LANDING_TABLE, LEXICON_TABLE, SALES_SOURCE_TABLES, read_table

from .conftest import duck_rows, rows_of


def test_products_bought_together_equal_their_sql(spark, sf_small):
    expected = duck_rows(sales.PRODUCTS_BOUGHT_TOGETHER_SQL, sf_small, ["raw_salesorderdetail"])
    assert rows_of(sales.products_bought_together(spark, sf_small)) == expected != []


def test_stored_warehouse_answers_parameterised_sql(spark, sf_small, tmp_path):
    root = str(tmp_path)
    jobs.build_sales_mart(spark, sf_small, root)
    from_source = sales.FACT_SALES_CTE + f", dim_store AS ({sales.DIM_STORE_SQL}), fact_sales AS (SELECT * FROM fact)" + jobs.FALLING_STORES
    for year in (2024, 2025):
        expected = duck_rows(from_source.replace(":year", str(year)), sf_small, list(SALES_SOURCE_TABLES))
        assert rows_of(jobs.stores_with_falling_sales(spark, sf_small, year, root)) == expected != []
    injected = "x' OR '1'='1"
    assert jobs.query_warehouse(spark, root, "SELECT * FROM dim_store WHERE storename = :name", name=injected).isEmpty()


def test_overview_adds_up_to_the_single_reports(spark, sf_small):
    rows = jobs.monthly_area_overview(spark, sf_small).collect()
    assert len({(r["year"], r["month"]) for r in rows}) == len(rows)
    by_month = {(r["year"], r["month"]): r["total_sales"] for r in sales.sales_by_month(spark, sf_small).collect()}
    assert {(r["year"], r["month"]): r["total_sales"] for r in rows if r["total_sales"] is not None} == by_month != {}
    assert sum(r["excursion_days"] for r in rows) == sensors.cold_zone_excursions(spark, sf_small).count()
    dated = [r for r in social.sentiment_by_written_date(spark, sf_small).collect() if r["written_date"]]
    assert sum(r["post_count"] for r in rows) == sum(r["post_count"] for r in dated) > 0
    for r in rows:
        days = [d for d in dated if (d["written_date"].year, d["written_date"].month) == (r["year"], r["month"])]
        if days:
            assert r["mean_sentiment"] == pytest.approx(sum(d["mean_sentiment"] * d["post_count"] for d in days) / r["post_count"])


def test_newest_figures_set_the_market_position(spark, sf_mid):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [("A", 2022, 50, None, early, "a", 0), ("A", 2023, 70, 7, early, "b", 1), ("A", 2023, 60, 6, early, "b", 2), ("A", 2023, 99, 9, early, "a", 5),
            ("B", 2023, 40, -4, late, "a", 0), ("B", 2021, 0, 1, late, "a", 1), ("B", 2022, 0, 0, late, "a", 2)]
    records = spark.createDataFrame(rows, "company_name string, report_year int, extracted_revenue long, extracted_net_profit long, "
                                          "modified_at timestamp_ntz, path string, place int")
    assert rows_of(FIN.market_position_by_year(records)) == rows_of(spark.createDataFrame([
        ("A", 2022, 50, None, 1.0, None, None), ("A", 2023, 60, 6, 0.6, 0.1, 0.2), ("B", 2021, 0, 1, None, None, None),
        ("B", 2022, 0, 0, 0.0, None, None), ("B", 2023, 40, -4, 0.4, -0.1, None)],
        "c string, y int, r long, p long, s double, m double, g double"))
    found = financial.market_position_by_year(spark, sf_mid).collect()
    shares = {}
    for r in found:
        shares[r["report_year"]] = shares.get(r["report_year"], 0) + (r["revenue_share"] or 0)
    assert shares and all(s == pytest.approx(1) for s in shares.values())


def test_years_in_other_digits_are_read(spark):
    text = "Competitor Nord - Year: ٢٠٢٣\nRevenue: IDR 1,200\nNet Income: IDR 100\n"  # made up
    docs = spark.createDataFrame([("p", "f.txt", text, None, "competitor"), ("q", "g.txt", "tahun fiskal 𝟚𝟘𝟚𝟜", None, "narrative")],
                                 "path string, file_name string, text string, error string, kind string")
    assert [r["report_year"] for r in FIN.competitor_records(docs).unionByName(FIN.competitor_records_strict(docs)).collect()] == [2023, 2023]
    assert [r["report_year"] for r in FIN.narrative_records(docs).collect()] == [2024]


def test_top_words_of_periods_stay_within_the_error(spark, sf_mid):
    """Quarters and years against exact counts of the same posts."""
    landing = read_table(spark, sf_mid, LANDING_TABLE)
    posts = SOC.nonblank_posts(SOC.collect_posts(landing, keep=("modified_at",)))
    staged = SOC.stage_posts(posts, F.trunc("modified_at", "month"), read_table(spark, sf_mid, LEXICON_TABLE))
    counts = {}
    for r in staged.select("date_processed", "sentiment_category", "top_words.word").collect():
        day = r["date_processed"]
        for period in (f"{day.year}", f"{day.year}-Q{(day.month + 2) // 3}"):
            counts.setdefault((period, r["sentiment_category"]), Counter()).update(r["word"])
    found = {}
    for r in social.top_words_by_period(spark, sf_mid).collect():
        found.setdefault((r["period"], r["sentiment_category"]), {})[r["word"]] = r["post_count_estimate"]
    assert found.keys() == {group for group, words in counts.items() if words} != set()
    for group, words in found.items():
        true, room = counts[group], 0.001 * counts[group].total()
        assert len(words) <= 50 and all(true[w] <= n <= true[w] + room for w, n in words.items())
        least = sorted(true.values(), reverse=True)[49] if len(true) >= 50 else 0
        assert {w for w, n in true.items() if n > least + room} <= words.keys()


def test_repeated_dimension_rows_are_reported_once(spark, sf_small, tmp_path):
    for name in SALES_SOURCE_TABLES:
        table = read_table(spark, sf_small, name)
        (table.union(table.where("businessentityid % 2 = 0")) if name == "raw_vendor" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    before = rows_of(sales.check_fact_sales_keys(spark, sf_small))
    after = rows_of(sales.check_fact_sales_keys(spark, str(tmp_path)))
    assert [r for r in after if r not in before] and all(r[0] == "dim_vendor" and r[4] == 2 for r in after if r not in before)
    assert [r for r in before if r not in after] == []
