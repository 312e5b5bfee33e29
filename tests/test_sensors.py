"""Sensor readings: parsing by header, checks, exact half-even means, warehouse reports."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakemart.functions.dates import reading_timestamp
from lakemart.functions.numbers import mean_half_even, parse_measure
from lakemart.plans import sensors as P
from lakemart.queries import sensors as Q

SENSOR_WORDS = ("sensor", "gudang", "pendingin", "warehouse", "temp")
COLUMNS = ("timestamp", "zone_id", "temperature_c", "humidity_percent", "temperature", "date")


def _files(spark, rows):
    return spark.createDataFrame(
        [(p, dt.datetime(2024, 1, 1), len(c), c) for p, c in rows],
        "path string, modified_at timestamp_ntz, size_bytes long, content binary")


def _python_readings(base):
    """Brute force: Python's csv module over every sensor file of the landing table."""
    table = pq.read_table(os.path.join(base, "landing_files.parquet")).to_pandas()
    out = {}
    for _, r in table.iterrows():
        name = r.path.rsplit("/", 1)[-1].lower()
        if not any(w in name for w in SENSOR_WORDS):
            continue
        try:
            text = bytes(r.content).decode("utf-8")
        except UnicodeDecodeError:
            continue
        records = [x for x in csv.reader(io.StringIO(text, newline="")) if x]
        if not records:
            continue
        header = records[0]
        for i, rec in enumerate(records[1:], 1):
            vals = []
            for c in COLUMNS:
                j = header.index(c) if c in header else -1
                v = rec[j] if 0 <= j < len(rec) else None
                vals.append(v if v != "" else None)
            out[(r.path, i)] = tuple(vals)
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_read_sensor_csvs_matches_python_csv(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    got = {(r.path, r.line_no): tuple(r)[2:] for r in Q.read_sensor_csvs(spark, base).collect()}
    assert got == _python_readings(base)


def test_kept_plus_rejected_equal_input(spark, sf_mid):
    files = P.sensor_files(Q.landing(spark, sf_mid))
    readings = P.read_sensor_csvs(files).count()
    accepted = P.accepted_sensor_readings(files).count()
    row_rejects = P.sensor_reading_rejects(files).where(F.col("line_no").isNotNull()).count()
    assert accepted + row_rejects == readings


def test_mixed_headers_and_reasons(spark):
    rows = [
        ("a/warehouse_1.csv", b"timestamp,zone_id,temperature_c,humidity_percent\r\n"
                              b"2024-01-01 1:00:00,N1,22.5,NA\r\n\r\n2024-02-30 10:00:00,N1,1,2\n"
                              b"2024-01-01 10:00:00,,3,4"),
        ("a/warehouse_2.csv", b"zone_id,timestamp,humidity_percent,temperature_c\n N1,2024-01-01 09:00:00,50,-"),
        ("a/gudang_A1.csv", b"timestamp,temperature\n2024-01-01 0:00:00,20"),
        ("a/sensor_bad.csv", b"\xff\xfe\x00"),
    ]
    files = _files(spark, rows)
    got = {(r.path, r.line_no): r.reason for r in P.sensor_reading_rejects(files).collect()}
    assert got == {("a/warehouse_1.csv", 2): "timestamp", ("a/warehouse_1.csv", 3): "zone",
                   ("a/gudang_A1.csv", 1): "zone", ("a/sensor_bad.csv", None): "file"}
    acc = {(r.path, r.line_no): (r.zone_id, r.temperature_c, r.humidity_percent)
           for r in P.accepted_sensor_readings(files).collect()}
    assert acc == {("a/warehouse_1.csv", 1): ("N1", 22.5, None),
                   ("a/warehouse_2.csv", 1): (" N1", None, 50.0)}


def test_ties_round_to_even_at_any_partitioning(spark):
    # Means of exactly 22.425, 22.375, 22.625, 62.925 and a negative tie.
    groups = {"a": ["22.42", "22.43"], "b": ["22.37", "22.38"], "c": ["22.62", "22.63"],
              "d": ["62.92", "62.93"], "e": ["-17.425", "-17.425"]}
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    for parts in (1, 3, 7):
        df = spark.createDataFrame(rows, "g string, v string").repartition(parts)
        agg = df.groupBy("g").agg(F.sum(parse_measure(F.col("v"))).alias("s"),
                                  F.count(parse_measure(F.col("v"))).alias("n"))
        got = {r.g: r.m for r in agg.select("g", mean_half_even(F.col("s"), F.col("n")).alias("m")).collect()}
        assert got == {"a": 22.42, "b": 22.38, "c": 22.62, "d": 62.92, "e": -17.42}


def test_reading_timestamp_shapes(spark):
    values = ["2023-01-05 7:00:00", "2023-01-05 07:00:00", "2023-02-30 10:00:00", "n/a",
              "11/01/2023 10:00", "2023-01-05 24:00:00", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(reading_timestamp(F.col("v")).alias("t")).collect()]
    assert got[:2] == [dt.datetime(2023, 1, 5, 7), dt.datetime(2023, 1, 5, 7)]
    assert got[2:] == [None] * 5


def test_measure_parsing(spark):
    df = spark.createDataFrame([(v,) for v in ["22.5", "-3", "NA", "N/A", "null", "-", "", " 1", "1e3"]], "v string")
    got = [r.m for r in df.select(parse_measure(F.col("v")).alias("m")).collect()]
    assert got[:2] == [Decimal("22.500000000000"), Decimal("-3.000000000000")]
    assert got[2:] == [None] * 7


def test_latest_keeps_last_non_null_per_measure(spark):
    temps = spark.createDataFrame([
        (dt.date(2024, 1, 1), "N1", 20.0, 50.0), (dt.date(2024, 1, 2), "N1", None, 55.0),
        (dt.date(2024, 1, 1), "N2", None, None)],
        "measurement_date date, zone_name string, avg_temperature_c double, avg_humidity_percent double")
    got = {r.zone_name: tuple(r)[1:] for r in P.latest_zone_temperatures(temps).collect()}
    assert got == {"N1": (dt.date(2024, 1, 2), 20.0, 55.0), "N2": (dt.date(2024, 1, 1), None, None)}


def test_zone_keys_follow_first_month_then_name(spark):
    def file(path, month, zone):
        return (path, dt.datetime(2024, month, 3), 1,
                f"timestamp,zone_id,temperature_c,humidity_percent\n2024-01-01 1:00:00,{zone},1,2".encode())
    files = spark.createDataFrame([file("x/temp_a.csv", 2, "B"), file("x/temp_b.csv", 1, "Z"),
                                   file("x/temp_c.csv", 2, "A"), file("x/temp_d.csv", 3, "Z")],
                                  "path string, modified_at timestamp_ntz, size_bytes long, content binary")
    got = sorted(tuple(r) for r in P.zone_keys_over_batches(files).collect())
    assert got == [("A", 2, "2024-02"), ("B", 3, "2024-02"), ("Z", 1, "2024-01")]


def test_facts_cover_every_summary_row(spark, sf_mid):
    assert Q.load_temperature_facts(spark, sf_mid).count() == Q.stage_sensor_summary(spark, sf_mid).count()
    n1 = Q.zone_temperature(spark, sf_mid).collect()
    assert all(r.zone_name == "N1" for r in n1)


def _python_summary(base):
    """Brute force: checks with strptime, exact Decimal means, half-even rounding."""
    import re
    from decimal import ROUND_HALF_EVEN
    ts_shape = re.compile(r"\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}")
    number = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
    groups = {}
    for (_, _), (ts, zone, temp, hum, _, _) in _python_readings(base).items():
        if ts is None or not ts_shape.fullmatch(ts):
            continue
        try:
            day = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S").date()
        except ValueError:
            continue
        if zone is None:
            continue
        g = groups.setdefault((day, zone), ([], []))
        if temp is not None and number.fullmatch(temp):
            g[0].append(Decimal(temp))
        if hum is not None and number.fullmatch(hum):
            g[1].append(Decimal(hum))

    def mean(values):
        if not values:
            return None
        return float((sum(values) / len(values)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
    return {k: (mean(t), mean(h)) for k, (t, h) in groups.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_daily_summary_matches_python(spark, data_root, sf):
    base = os.path.join(data_root, sf)
    got = {(r.date, r.zone_id): (r.avg_temperature_c, r.avg_humidity_percent)
           for r in Q.stage_sensor_summary(spark, base).collect()}
    assert got == _python_summary(base)
