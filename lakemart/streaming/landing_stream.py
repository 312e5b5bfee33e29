"""Continuous versions of the lake jobs, on Structured Streaming.

Landing files arrive as new Parquet files of landing rows
``(path, modified_at, size_bytes, content)`` in a source folder (oldest first).
Each job is a ``readStream`` of that folder with a ``foreachBatch`` sink:

* every micro-batch writes its output under ``.../batch_id=<id>`` with
  overwrite, so a batch replayed after a crash replaces its own output
  instead of adding to it (exactly-once together with the checkpoint);
* state that later batches need (collision ranks, partial sums, word counts)
  is kept as compact per-batch partial tables, and the current result is
  their aggregate, so late readings simply add to the (date, zone) groups
  they belong to and nothing is ever dropped for being late.

A stopped job restarted with the same checkpoint folder resumes after the
last committed batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.files import file_type, split_name
from lakemart.functions.text import file_name
from lakemart.operators.ranking import rank_within_groups
from lakemart.plans import financial as FIN
from lakemart.plans import sensors as SENS
from lakemart.plans import social as SOC
from lakemart.sources.landing import LANDING_SCHEMA, copy_files_to_lake
from lakemart.storage import replace_partitions, replace_table


def landing_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landing rows as a stream, oldest source file first."""
    return (spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source_dir))


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming job failed: {query.exception()}")


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _read_parts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], schema + ", batch_id bigint")


# --------------------------------------------------------------------------
# Financial records
# --------------------------------------------------------------------------

RECORDS_SCHEMA = ("original_filename string, company_name string, report_year int, "
                  "report_type string, extracted_revenue bigint, extracted_net_profit bigint")


def stream_financial_records(spark: SparkSession, source_dir: str, out_root: str) -> DataFrame:
    """Append each arriving report's records once; returns all records so far."""
    records_root = f"{out_root}/records"

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged, errors = FIN.financial_records_from_landing(batch)
        replace_table(staged, _batch_path(records_root, batch_id))
        replace_table(errors, _batch_path(f"{out_root}/unreadable", batch_id))

    run_until_caught_up(landing_stream(spark, source_dir), handle, f"{out_root}/checkpoint")
    return _read_parts(spark, records_root, RECORDS_SCHEMA).drop("batch_id")


# --------------------------------------------------------------------------
# Lake ingest
# --------------------------------------------------------------------------

MANIFEST_SCHEMA = ("path string, file_name string, file_type string, lake_name string, "
                   "lake_path string, size_bytes bigint, status string")


def stream_lake_ingest(spark: SparkSession, source_dir: str, lake_root: str, out_root: str) -> DataFrame:
    """Copy arriving files into the lake; names taken by earlier batches never change.

    A file's rank in its (file_type, file_name) group is the number of
    earlier files of that group in the manifest plus its rank in the batch.
    """
    manifest_root = f"{out_root}/manifest"

    def handle(batch: DataFrame, batch_id: int) -> None:
        meta = batch.select("path", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
                            "size_bytes", file_name(F.col("path")).alias("file_name")) \
            .withColumn("file_type", file_type(F.col("file_name")))
        earlier = _read_parts(spark, manifest_root, MANIFEST_SCHEMA) \
            .where(F.col("batch_id") < batch_id) \
            .groupBy("file_type", "file_name").agg(F.count(F.lit(1)).alias("_taken"))
        ranked = rank_within_groups(meta, ["file_type", "file_name"], ["modified_at", "path"], "_in_batch")
        ranked = ranked.join(earlier, ["file_type", "file_name"], "left") \
            .withColumn("rank", F.col("_in_batch") + F.coalesce(F.col("_taken"), F.lit(0)))
        stem, ext = split_name(F.col("file_name"))
        renamed = F.concat(stem, F.lit("_"), F.date_format("modified_at", "yyyyMMdd_HHmmss"),
                           F.lit("_"), F.col("rank").cast("string"), ext)
        planned = ranked.withColumn("lake_name", F.when(F.col("rank") == 1, F.col("file_name"))
                                    .otherwise(renamed)) \
            .withColumn("lake_path", F.concat_ws("/", "file_type", "lake_name")) \
            .join(batch.select("path", "content"), "path")
        replace_table(copy_files_to_lake(planned, lake_root), _batch_path(manifest_root, batch_id))

    run_until_caught_up(landing_stream(spark, source_dir), handle, f"{out_root}/checkpoint")
    return _read_parts(spark, manifest_root, MANIFEST_SCHEMA).drop("batch_id")


# --------------------------------------------------------------------------
# Sensor daily summary
# --------------------------------------------------------------------------

PARTIALS_SCHEMA = ("date date, zone_id string, temp_sum decimal(38,12), temp_n bigint, "
                   "hum_sum decimal(38,12), hum_n bigint")
REJECTS_SCHEMA = "path string, line_no int, reason string"


def stream_sensor_daily_summary(spark: SparkSession, source_dir: str, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Keep the daily zone summary current; returns (summary, rejects) after catching up.

    Each batch stores its per (date, zone) partial sums; then the summary rows
    of the dates the batch touched are recomputed from all partials of those
    dates and replaced (dynamic partition overwrite by date).
    """
    partials_root = f"{out_root}/partials"
    summary_path = f"{out_root}/summary"

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = SENS.sensor_files(batch)
        replace_table(SENS.daily_partials(SENS.read_sensor_csvs(files)), _batch_path(partials_root, batch_id))
        replace_table(SENS.sensor_reading_rejects(files), _batch_path(f"{out_root}/rejects", batch_id))
        touched = spark.read.parquet(_batch_path(partials_root, batch_id)).select("date").distinct()
        all_parts = _read_parts(spark, partials_root, PARTIALS_SCHEMA).where(F.col("batch_id") <= batch_id)
        current = SENS.summary_from_partials(all_parts.join(touched, "date", "left_semi"))
        replace_partitions(current, summary_path, ["date"])

    run_until_caught_up(landing_stream(spark, source_dir), handle, f"{out_root}/checkpoint")
    try:
        summary = spark.read.parquet(summary_path).select("date", "zone_id", "avg_temperature_c",
                                                          "avg_humidity_percent")
    except AnalysisException:
        summary = spark.createDataFrame([], "date date, zone_id string, avg_temperature_c double, "
                                            "avg_humidity_percent double")
    rejects = _read_parts(spark, f"{out_root}/rejects", REJECTS_SCHEMA).drop("batch_id")
    return summary, rejects


# --------------------------------------------------------------------------
# Word post counts
# --------------------------------------------------------------------------

def stream_word_post_counts(spark: SparkSession, source_dir: str, out_root: str) -> DataFrame:
    """Per-word post counts kept current as social files arrive."""
    parts_root = f"{out_root}/word_counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        posts = SOC.nonblank_posts(SOC.collect_posts(batch))
        replace_table(SOC.word_post_counts(SOC.post_top_words(posts)), _batch_path(parts_root, batch_id))

    run_until_caught_up(landing_stream(spark, source_dir), handle, f"{out_root}/checkpoint")
    parts = _read_parts(spark, parts_root, "word string, post_count bigint")
    return parts.groupBy("word").agg(F.sum("post_count").cast("bigint").alias("post_count"))
