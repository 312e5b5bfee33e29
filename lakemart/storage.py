"""Table storage under one root: lake files, staged tables, warehouse, rejects.

Layout under ``root``::

    csv/ txt/ pdf/ others/        raw lake files (copied bytes)
    tables/manifest               lake manifest
    tables/staging/<name>         staged summaries (Parquet)
    exports/<name>                staged summaries as CSV with header
    tables/warehouse/<name>       dimensions and facts (Parquet)
    tables/rejects/<name>         rows a job could not use, with the reason

A root that is refreshed as a whole holds one such layout per refresh under
``versions/`` and the log ``published``, whose last line names the one to read.

Parquet has no constraints or MERGE, so keys are enforced by the operators
(insert-if-absent, stable surrogate keys).  Jobs assume one writer, write
dimensions before facts, and never overwrite a path that the same plan reads.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


PUBLISHED = "number int, version string"


class Layout:
    """Paths of every table a job writes under one root folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def lake(self) -> str:
        return self.root

    @property
    def manifest(self) -> str:
        return f"{self.root}/tables/manifest"

    def staging(self, name: str) -> str:
        return f"{self.root}/tables/staging/{name}"

    def export(self, name: str) -> str:
        return f"{self.root}/exports/{name}"

    def warehouse(self, name: str) -> str:
        return f"{self.root}/tables/warehouse/{name}"

    def rejects(self, name: str) -> str:
        return f"{self.root}/tables/rejects/{name}"

    def source_copy(self, name: str) -> str:
        return f"{self.root}/tables/source/{name}"


def new_version(root: str) -> Layout:
    """A new empty folder under ``root`` for a version of the warehouse that nobody reads yet."""
    return Layout(f"{root.rstrip('/')}/versions/{uuid.uuid4().hex[:12]}")


def publish(spark: SparkSession, root: str, version: Layout) -> None:
    """Make ``version`` the warehouse that readers of ``root`` find, by appending one line to its log."""
    number = read_stored(spark, f"{root.rstrip('/')}/published", PUBLISHED).count() + 1
    line = spark.range(1).select(F.lit(number).alias("number"), F.lit(version.root.rsplit("/", 1)[1]).alias("version"))
    append_table(line, f"{root.rstrip('/')}/published")


def published(spark: SparkSession, root: str) -> Layout:
    """The last published version under ``root``; ``root`` itself where none was ever published."""
    last = read_stored(spark, f"{root.rstrip('/')}/published", PUBLISHED).agg(F.max(F.struct("number", "version"))).first()[0]
    return Layout(f"{root.rstrip('/')}/versions/{last['version']}" if last else root)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the table at ``path``, replacing its schema and rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # A dynamic-partition session setting must not turn a full replace into a
    # partial one.
    writer.option("partitionOverwriteMode", "static").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions ``df`` holds rows for; other partitions stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to the table at ``path`` (no de-duplication)."""
    df.write.mode("append").parquet(path)


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when it was never written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path`` with its declared columns, partition columns included; empty when it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV export with a header line, replacing earlier output.

    Fields holding a comma, a double quote or a line break are quoted, with
    inner quotes doubled; nothing is trimmed; null is an empty field and an
    empty string is ``""``.
    """
    (df.write.mode("overwrite")
     .option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("lineSep", "\n")
     .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export back with an explicit schema (multi-line fields included)."""
    return (spark.read.schema(schema)
            .option("header", "true").option("quote", '"').option("escape", '"')
            .option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST")
            .csv(path))
