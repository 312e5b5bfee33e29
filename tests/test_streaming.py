"""Streaming lake jobs: fed in arrival batches, stopped and resumed, equal to the batch jobs."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import os

from lakemart.plans import financial as FIN
from lakemart.plans import lake as LAKE
from lakemart.plans import sensors as SENS
from lakemart.plans import social as SOC
from lakemart.sources.landing import LANDING_SCHEMA
from lakemart.streaming import landing_stream as S

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)

# Landing files made up for the test: zoned readings (one file holds a late
# reading for an earlier day), a zone-less log, posts, a competitor report,
# and one file name delivered twice from different folders.
FILES = [
    ("in/a/warehouse_climate_1.csv", 0,
     b"timestamp,zone_id,temperature_c,humidity_percent\n2024-03-01 1:00:00,N1,20.5,50\n"
     b"2024-03-01 2:00:00,N1,21.5,NA\n"),
    ("in/a/tweet_mentions_1.txt", 1, b"Lovely quiet ride today!\n\n  \nThe pump broke, poor kit\n"),
    ("in/b/warehouse_climate_1.csv", 2,
     b"zone_id,timestamp,humidity_percent,temperature_c\nN1,2024-03-02 00:00:00,60,19\n"),
    ("in/b/competitor_digest.txt", 3,
     b"Competitor North - Year: 2023\nRevenue: IDR 1,000\nNet Income: IDR 100\n"),
    ("in/c/warehouse_climate_9.csv", 4,
     b"timestamp,zone_id,temperature_c,humidity_percent\n2024-03-01 3:00:00,N1,22.425,51\n"
     b"2024-03-01 4:00:00, N1,x,52\n"),
    ("in/c/gudang_S1_sensor_log.csv", 5, b"timestamp,temperature\n2024-03-01 0:00:00,20\n"),
    ("in/c/tweet_mentions_2.txt", 6, b"Lovely quiet ride today!\nnew frame, great!\n"),
]


def _landing(spark, files):
    rows = [(p, T0 + dt.timedelta(hours=h), len(c), c) for p, h, c in files]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def _feed(spark, files, folder, start):
    """Write each file's landing row as its own Parquet file, oldest first."""
    for k, row in enumerate(files, start=start):
        out = os.path.join(folder, f"chunk={k:03d}")
        _landing(spark, [row]).coalesce(1).write.mode("overwrite").parquet(out)
        for part in glob.glob(os.path.join(out, "part-*")):
            os.utime(part, (1_700_000_000 + 60 * k,) * 2)


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_streams_equal_batch_after_resume(spark, tmp_path):
    src = str(tmp_path / "source")
    out = str(tmp_path / "out")
    landing = _landing(spark, FILES)

    _feed(spark, FILES[:3], src, 0)
    S.stream_financial_records(spark, f"{src}/*", f"{out}/fin")
    S.stream_sensor_daily_summary(spark, f"{src}/*", f"{out}/sens")
    S.stream_word_post_counts(spark, f"{src}/*", f"{out}/words")
    S.stream_lake_ingest(spark, f"{src}/*", str(tmp_path / "lake"), f"{out}/ingest")

    _feed(spark, FILES[3:], src, 3)
    records = S.stream_financial_records(spark, f"{src}/*", f"{out}/fin")
    summary, rejects = S.stream_sensor_daily_summary(spark, f"{src}/*", f"{out}/sens")
    words = S.stream_word_post_counts(spark, f"{src}/*", f"{out}/words")
    manifest = S.stream_lake_ingest(spark, f"{src}/*", str(tmp_path / "lake"), f"{out}/ingest")

    staged, _ = FIN.financial_records_from_landing(landing)
    assert _bag(records) == _bag(staged)
    sensor_files = SENS.sensor_files(landing)
    assert _bag(summary) == _bag(SENS.daily_sensor_summary(sensor_files))
    assert _bag(rejects) == _bag(SENS.sensor_reading_rejects(sensor_files))
    posts = SOC.nonblank_posts(SOC.collect_posts(landing))
    assert _bag(words) == _bag(SOC.word_post_counts(SOC.post_top_words(posts)))
    batch_manifest = LAKE.ingest_landing_files(landing, str(tmp_path / "lake_batch"))
    assert _bag(manifest) == _bag(batch_manifest)
    names = {r.path: r.lake_name for r in manifest.collect()}
    assert names["in/a/warehouse_climate_1.csv"] == "warehouse_climate_1.csv"
    assert names["in/b/warehouse_climate_1.csv"] == "warehouse_climate_1_20240301_100000_2.csv"
    by_zone = {(r.date, r.zone_id): r.avg_temperature_c for r in summary.collect()}
    assert by_zone[(dt.date(2024, 3, 1), "N1")] == 21.48   # (20.5 + 21.5 + 22.425) / 3, late file included
