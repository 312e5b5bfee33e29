"""Source tables: the OLTP sales snapshot and the landing-file table.

Tables are Parquet folders or files named ``<base>/<name>.parquet``.  Only the
columns a job selects are read (Catalyst prunes the scan), so a table with a
large ``content`` or XML column costs nothing for jobs that do not use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eleven OLTP tables the sales mart reads, in snapshot order.
SALES_SOURCE_TABLES = (
    "raw_salesorderdetail", "raw_salesorderheader", "raw_product", "raw_customer",
    "raw_person", "raw_store", "raw_vendor", "raw_productvendor", "raw_employee",
    "raw_employeedepartmenthistory", "raw_department",
)

LANDING_TABLE = "landing_files"
LEXICON_TABLE = "sentiment_lexicon"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source table stored as Parquet under ``base``."""
    return spark.read.parquet(table_path(base, name))


class SourceTables:
    """Lazy accessor for the source tables under one base folder.

    ``tables.raw_product`` or ``tables["raw_product"]`` returns the DataFrame;
    nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str,
                    lower_bound: int, upper_bound: int, num_partitions: int,
                    properties: dict | None = None) -> DataFrame:
    """Read a database table in ``num_partitions`` parallel ranges of ``partition_column``.

    Without bounds a JDBC read is one task over one connection; the range
    split lets every executor read its slice.
    """
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=properties or {})


def run_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame],
            params: dict | None = None) -> DataFrame:
    """Run SQL with named parameters (``:name``) over DataFrames registered as views.

    Parameters are bound by Spark, never pasted into the text; the result is
    a lazy DataFrame in the same Catalyst plan as its inputs.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=params or {})
