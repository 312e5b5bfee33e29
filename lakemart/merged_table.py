"""A stored table with one row per key, kept current by merging batches of newer rows.

Rows lie in parts, ranges of the key, and each part in runs, one per merge.  A
merge writes its batch as a new run of the parts that it touches.  Only when a
part's newer runs outgrow its first does the merge put them together, so rows
are rewritten a few times in all, however many merges there are.  A merge
appends one line per part to a log when all of its runs are complete.  Readers
take the logged runs and of each key the latest row, so they find no key twice
and never see half a merge, and a merge that broke off is simply done again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemart.storage import append_table, read_stored

PART, VERSION, ROWS, WHOLE = "_part", "_version", "_rows", "_whole"
LOG = f"{PART} bigint, {VERSION} int, {ROWS} bigint, {WHOLE} boolean"

# Runs of a part are put together when the newer ones hold this many times the rows of the first, or when there are too many to read.
NEWER_ROWS = 2
MOST_RUNS = 64


class MergedTable:
    """Current rows by the integer ``key``: of several rows with one key that with the largest ``order`` value counts.

    Ids that grow with time keep a merge small: new keys and late corrections
    meet in the last parts.  ``rows_per_part`` is the width of a part's key range.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, order: str, rows_per_part: int = 1 << 22):
        self.spark, self.key, self.order = spark, key, order
        self.rows_path, self.log_path = f"{path}/rows", f"{path}/log"
        self.schema = StructType.fromDDL(schema)
        self.part = F.floor(F.col(key) / rows_per_part)

    def _parts(self) -> dict[int, list[Row]]:
        """The runs of each part since it was last written whole: some lines for millions of rows, so the driver can hold them."""
        runs = read_stored(self.spark, self.log_path, LOG).groupBy(PART).agg(
            F.sort_array(F.collect_list(F.struct(VERSION, ROWS))).alias("runs"), F.max(F.when(F.col(WHOLE), F.col(VERSION))).alias("first"))
        return {r[PART]: r["runs"] for r in runs.select(PART, F.filter("runs", lambda run: run[VERSION] >= F.col("first")).alias("runs")).collect()}

    def _rows(self, parts: dict[int, list[Row]]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.rows_path}/{run[VERSION]}/{PART}={p}" for p, runs in parts.items() for run in runs])

    def read(self) -> DataFrame:
        """The current rows."""
        parts = self._parts()
        single = self._rows({p: runs for p, runs in parts.items() if len(runs) == 1})
        several = {p: runs for p, runs in parts.items() if len(runs) > 1}
        return single.unionByName(latest(self._rows(several), self.key, self.order)) if several else single

    def merge(self, batch: DataFrame) -> None:
        """Insert the rows of new keys and replace stored rows by later ones; rows without a key are left out."""
        batch = batch.select(self.schema.names).where(F.col(self.key).isNotNull())
        parts = self._parts()
        added = dict(batch.groupBy(self.part).count().collect())
        if not added:
            return
        version = max((runs[-1][VERSION] for runs in parts.values()), default=0) + 1
        extended = [p for p in added if p in parts and not _outgrown(parts[p], added[p])]
        rewritten = {p: runs for p, runs in parts.items() if p in added and p not in extended}
        rows = self._rows(rewritten).unionByName(batch) if rewritten else batch
        path = f"{self.rows_path}/{version}"
        latest(rows, self.key, self.order).withColumn(PART, self.part).hint("rebalance", PART) \
            .write.mode("overwrite").partitionBy(PART).parquet(path)
        written = read_stored(self.spark, path, f"{PART} bigint").where(F.col(PART).isin(list(added)))
        lines = written.groupBy(PART).agg(F.lit(version).alias(VERSION), F.count("*").alias(ROWS)).withColumn(WHOLE, ~F.col(PART).isin(extended))
        append_table(lines.coalesce(1), self.log_path)


def _outgrown(runs: list[Row], added: int) -> bool:
    """Whether a part with these runs is written whole when ``added`` rows come."""
    first, *newer = [run[ROWS] for run in runs]
    return sum(newer) + added >= NEWER_ROWS * first or len(runs) >= MOST_RUNS


def latest(rows: DataFrame, key: str, order: str | Column) -> DataFrame:
    """One row per key: that with the largest ``order`` value, of equal ones the largest in the order of the columns."""
    others = [c for c in rows.columns if c != key]
    newest = rows.groupBy(key).agg(F.max(F.struct(F.col(order).alias("_order"), *others)).alias("_row"))
    return newest.select(*[F.col(key) if c == key else F.col("_row")[c].alias(c) for c in rows.columns])
