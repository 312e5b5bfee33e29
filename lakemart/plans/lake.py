"""Landing area and raw lake: listing, typing, classification, collision-free names, copy.

Input is a table of landing files ``(path, modified_at, size_bytes, content)``
(for a directory tree, :func:`lakemart.sources.landing.read_landing_folder`
builds it with Spark's ``binaryFile`` source).  Metadata steps never select
``content``, so the Parquet scan skips the file bytes entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.files import category, file_type, split_name
from lakemart.functions.text import file_name
from lakemart.operators.ranking import rank_within_groups
from lakemart.sources.landing import copy_files_to_lake


def list_landing_files(landing: DataFrame) -> DataFrame:
    """Every landing file with base name, size and modification time (no bytes)."""
    return landing.select("path", file_name(F.col("path")).alias("file_name"), "size_bytes",
                          F.col("modified_at").cast("timestamp_ntz").alias("modified_at"))


def lake_file_types(landing: DataFrame) -> DataFrame:
    """Lake folder type of every landing file: pdf, csv, txt or others."""
    return landing.select("path", file_type(file_name(F.col("path"))).alias("file_type"))


def classify_lake_files(landing: DataFrame) -> DataFrame:
    """Landing files whose names match a category keyword; unmatched files are left out."""
    named = landing.select("path", file_name(F.col("path")).alias("file_name"))
    return named.select("path", "file_name", category(F.col("file_name")).alias("category")) \
        .where(F.col("category").isNotNull())


def lake_file_counts(landing: DataFrame) -> DataFrame:
    """Number of classified landing files per category."""
    return classify_lake_files(landing).groupBy("category").agg(F.count(F.lit(1)).alias("file_count"))


def resolve_lake_name_collisions(landing: DataFrame) -> DataFrame:
    """Distinct lake names for files that would share a lake folder and name.

    Within one (file_type, file_name) group, files are ranked by modified_at,
    then path; rank 1 keeps its name, rank k becomes
    ``stem_<yyyyMMdd_HHmmss>_<k><ext>``.  The rank is skew-safe: one file name
    repeated across a third of all folders is still split across tasks.
    """
    meta = landing.select("path", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
                          "size_bytes", file_name(F.col("path")).alias("file_name")) \
        .withColumn("file_type", file_type(F.col("file_name")))
    ranked = rank_within_groups(meta, ["file_type", "file_name"], ["modified_at", "path"], "rank")
    stem, ext = split_name(F.col("file_name"))
    renamed = F.concat(stem, F.lit("_"), F.date_format("modified_at", "yyyyMMdd_HHmmss"),
                       F.lit("_"), F.col("rank").cast("string"), ext)
    return ranked.select("path", "file_name", "file_type", "modified_at", "size_bytes", "rank",
                         F.when(F.col("rank") == 1, F.col("file_name")).otherwise(renamed)
                         .alias("lake_name"))


def lake_plan(landing: DataFrame) -> DataFrame:
    """Where each landing file goes: ``file_type/lake_name``, with its size."""
    return resolve_lake_name_collisions(landing).select(
        "path", "file_name", "file_type", "lake_name",
        F.concat_ws("/", "file_type", "lake_name").alias("lake_path"), "size_bytes")


MANIFEST_COLUMNS = ("path", "file_name", "file_type", "lake_name", "lake_path", "size_bytes", "status")


def ingest_landing_files(landing: DataFrame, lake_root: str) -> DataFrame:
    """Copy every landing file to ``lake_root/lake_path`` and return the manifest rows.

    The copy runs on executors (one ``mapInPandas`` pass, Arrow batches), each
    file written and read back to set ``status`` to ``copied`` or ``failed``;
    a failed copy never stops the others.  Names are deterministic, so a rerun
    into the same root rewrites the same files.  The returned frame is lazy:
    write it (see :func:`lakemart.plans.jobs.ingest`) to run the copy once.
    """
    plan = lake_plan(landing)
    content = landing.select(F.col("path").alias("_p"), "content")
    to_copy = plan.join(content, plan.path == content._p, "inner").drop("_p")
    copied = copy_files_to_lake(to_copy, lake_root)
    return copied.select(*MANIFEST_COLUMNS)


def redelivered_files(landing: DataFrame) -> DataFrame:
    """Classified files whose bytes equal those of an earlier file of their category, with that file's path.

    Only digests are compared, so no file content is shuffled.
    """
    files = (landing.select("path", category(file_name(F.col("path"))).alias("category"), "size_bytes", "modified_at",
                            F.sha2("content", 256).alias("digest")).where("category is not null").checkpoint())
    originals = (files.groupBy("category", "digest").agg(F.min(F.struct("modified_at", "path")).alias("first"), F.count("*").alias("n"))
                 .where("n > 1").select("category", "digest", F.col("first.path").alias("original_path")))
    return (files.join(originals, ["category", "digest"]).where("path <> original_path")
            .select("path", "category", "size_bytes", "original_path"))
