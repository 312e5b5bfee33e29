"""Landing-area and lake queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.plans import lake as L
from lakemart.session import new_run_folder
from lakemart.sources.tables import LANDING_TABLE, read_table
from lakemart.storage import Layout, replace_table


def landing(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, LANDING_TABLE)


def list_landing_files(spark: SparkSession, base: str) -> DataFrame:
    return L.list_landing_files(landing(spark, base))


def lake_file_types(spark: SparkSession, base: str) -> DataFrame:
    return L.lake_file_types(landing(spark, base))


def classify_lake_files(spark: SparkSession, base: str) -> DataFrame:
    return L.classify_lake_files(landing(spark, base))


def lake_file_counts(spark: SparkSession, base: str) -> DataFrame:
    return L.lake_file_counts(landing(spark, base))


def resolve_lake_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    return L.resolve_lake_name_collisions(landing(spark, base)).select("path", "file_type", "lake_name")


def redelivered_files(spark: SparkSession, base: str) -> DataFrame:
    return L.redelivered_files(landing(spark, base))


def ingest(spark: SparkSession, landing_df: DataFrame, lake_root: str) -> DataFrame:
    """Copy landing files into the lake under ``lake_root`` and write the manifest table."""
    layout = Layout(lake_root)
    replace_table(L.ingest_landing_files(landing_df, layout.lake), layout.manifest)
    return spark.read.parquet(layout.manifest)


def ingest_landing_files(spark: SparkSession, base: str, lake_root: str | None = None) -> DataFrame:
    """Ingest into ``lake_root`` (default: a new folder under the shared checkpoint folder)."""
    root = lake_root or new_run_folder(spark, "lake")
    return ingest(spark, landing(spark, base), root)


# Plain SQL statements of the metadata queries (DuckDB dialect).

_NAME = "regexp_extract(path, '[^/]*$')"
_EXT = f"CASE WHEN contains({_NAME}, '.') THEN lower(regexp_extract({_NAME}, '[^.]*$')) ELSE '' END"
_TYPE = f"CASE WHEN {_EXT} IN ('pdf', 'csv', 'txt') THEN {_EXT} ELSE 'others' END"

LIST_LANDING_FILES_SQL = f"SELECT path, {_NAME} AS file_name, size_bytes, modified_at FROM landing_files"

LAKE_FILE_TYPES_SQL = f"SELECT path, {_TYPE} AS file_type FROM landing_files"

_LOWER_NAME = f"lower({_NAME})"
CATEGORY_SQL = f"""
CASE WHEN regexp_matches({_LOWER_NAME}, 'sensor|gudang|pendingin|warehouse|temp') THEN 'sensors'
     WHEN regexp_matches({_LOWER_NAME}, 'tweet|social_media|socmed') THEN 'social'
     WHEN regexp_matches({_LOWER_NAME}, 'financial|laporan|report|keuangan|market|competitor') THEN 'financial'
END"""

CLASSIFY_LAKE_FILES_SQL = f"""
SELECT path, {_NAME} AS file_name, {CATEGORY_SQL} AS category FROM landing_files
WHERE {CATEGORY_SQL} IS NOT NULL
"""

LAKE_FILE_COUNTS_SQL = f"""
SELECT category, count(*) AS file_count FROM ({CLASSIFY_LAKE_FILES_SQL}) GROUP BY category
"""

RESOLVE_LAKE_NAME_COLLISIONS_SQL = f"""
WITH f AS (
  SELECT path, modified_at, {_NAME} AS file_name, {_TYPE} AS file_type FROM landing_files
), r AS (
  SELECT *, row_number() OVER (PARTITION BY file_type, file_name ORDER BY modified_at, path) AS rk,
         CASE WHEN contains(file_name, '.') THEN '.' || regexp_extract(file_name, '[^.]*$') ELSE '' END AS ext
  FROM f
)
SELECT path, file_type,
       CASE WHEN rk = 1 THEN file_name
            ELSE left(file_name, length(file_name) - length(ext)) || '_' || strftime(modified_at, '%Y%m%d_%H%M%S')
                 || '_' || CAST(rk AS VARCHAR) || ext END AS lake_name
FROM r
"""
