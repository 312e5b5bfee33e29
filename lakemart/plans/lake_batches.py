"""Lake facts loaded batch by batch: each delivery adds its own facts to those stored before.

A batch is a calendar month of the files' modification times.  Fact tables are
partitioned by batch, and a record of loaded batches is written last.  So a
batch loaded again adds nothing, and one that broke off is written afresh,
without touching any other.  The batch is a column, not a loop: a backfill of
many months takes the same few Spark jobs as one month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.operators.keys import max_id
from lakemart.plans import financial as FIN
from lakemart.plans import sensors as SENS
from lakemart.plans import social as SOC
from lakemart.plans.jobs import insert_missing
from lakemart.schemas import (DIM_COMPANY, DIM_SENTIMENT_CATEGORY, DIM_WAREHOUSE_ZONE, FACT_FINANCIAL,
                              FACT_SOCIAL_MEDIA_SENTIMENT, FACT_WAREHOUSE_TEMPERATURE, SENTIMENT_SEEDS)
from lakemart.storage import Layout, append_table, read_stored, replace_partitions

BATCH = "batch_month"
LOADED_BATCHES = f"{BATCH} string"

# Each fact table with its columns, its row id and what a batch's total adds up.
BATCHED_FACTS = {
    "fact_warehouse_temperature": (FACT_WAREHOUSE_TEMPERATURE, "fact_temp_id", "avg_temperature_c"),
    "fact_social_media_sentiment": (FACT_SOCIAL_MEDIA_SENTIMENT, "fact_sentiment_id", "tweet_count"),
    "fact_financial": (FACT_FINANCIAL, "fact_financial_id", "revenue"),
}
DIMENSIONS = {"dim_warehouse_zone": DIM_WAREHOUSE_ZONE, "dim_sentiment_category": DIM_SENTIMENT_CATEGORY, "dim_company": DIM_COMPANY}


class LakeBatches:
    """The lake part of a warehouse that grows by batches."""

    def __init__(self, spark: SparkSession, layout: Layout):
        self.spark = spark
        self.layout = layout
        self.record = layout.warehouse("loaded_batches")

    def facts(self, name: str) -> DataFrame:
        """A stored fact table, with the batch of each fact."""
        return read_stored(self.spark, self.layout.warehouse(name), f"{BATCHED_FACTS[name][0]}, {BATCH} string")

    def dimension(self, name: str) -> DataFrame:
        return read_stored(self.spark, self.layout.warehouse(name), DIMENSIONS[name])

    def load(self, landing: DataFrame, lexicon: DataFrame) -> None:
        """Add the facts of all batches in ``landing`` that aren't stored yet.

        A batch must be complete when it is loaded: files that arrive for a
        loaded month are not read.  New zones and companies are numbered batch
        by batch, then by name; ids once given never change.
        """
        stored = read_stored(self.spark, self.record, LOADED_BATCHES)
        files = (landing.withColumn(BATCH, F.date_format("modified_at", "yyyy-MM"))
                 .join(F.broadcast(stored), BATCH, "left_anti"))  # months are few
        batches = files.select(BATCH).distinct().checkpoint()
        if batches.isEmpty():
            return
        self._load_temperatures(files)
        self._load_sentiment(files, lexicon)
        self._load_financials(files)
        append_table(batches, self.record)

    def _load_temperatures(self, files: DataFrame) -> None:
        readings = SENS.read_sensor_csvs(SENS.sensor_files(files), keep=("modified_at",)) \
            .withColumn(BATCH, F.date_format("modified_at", "yyyy-MM"))
        by = (BATCH,)
        summary = SENS.summary_from_partials(SENS.daily_partials(readings, by), by).checkpoint()
        append_table(SENS.extend_zones(self.dimension("dim_warehouse_zone"), summary, first=BATCH), self.layout.warehouse("dim_warehouse_zone"))
        self._add("fact_warehouse_temperature", SENS.temperature_facts(summary, self.dimension("dim_warehouse_zone"), keep=by))

    def _load_sentiment(self, files: DataFrame, lexicon: DataFrame) -> None:
        """One fact per batch and label, dated the last day of the month."""
        seeds = self.spark.createDataFrame(list(SENTIMENT_SEEDS), DIM_SENTIMENT_CATEGORY)
        insert_missing(self.spark, seeds, self.layout.warehouse("dim_sentiment_category"), ["category_name"], DIM_SENTIMENT_CATEGORY)
        posts = SOC.nonblank_posts(SOC.collect_posts(files, keep=("modified_at",)))
        scored = SOC.stage_posts(posts, F.last_day("modified_at"), lexicon) \
            .select("date_processed", "sentiment_category", "sentiment_score", "top_words", "original_filename").checkpoint()
        facts = SOC.sentiment_facts(scored, self.dimension("dim_sentiment_category"))
        month = F.date_format(F.to_date(F.col("datekey").cast("string"), "yyyyMMdd"), "yyyy-MM")
        self._add("fact_social_media_sentiment", facts.withColumn(BATCH, month))

    def _load_financials(self, files: DataFrame) -> None:
        reports = FIN.financial_files(files)
        docs = FIN.report_documents(reports.where("kind <> 'none'"))
        keep = ("path",)
        records = FIN.stage_financial_records(FIN.competitor_records(docs, keep), FIN.narrative_records(docs, keep=keep))
        records = records.join(files.select("path", BATCH), "path").checkpoint()
        append_table(FIN.extend_companies(self.dimension("dim_company"), records, first=BATCH), self.layout.warehouse("dim_company"))
        self._add("fact_financial", FIN.financial_facts(records, self.dimension("dim_company"), keep=(BATCH,)))

    def _add(self, name: str, facts: DataFrame) -> None:
        """Write the facts of new batches, each as a partition of its own; row ids go on from the largest stored."""
        _, row_id, _ = BATCHED_FACTS[name]
        start = max_id(self.facts(name), row_id) + 1
        # Rebalancing gathers a small batch in one file and splits a large one.
        rows = facts.hint("rebalance", BATCH).withColumn(row_id, F.monotonically_increasing_id() + start)
        replace_partitions(rows, self.layout.warehouse(name), [BATCH])

    def report(self) -> DataFrame:
        """Per batch and fact table: facts added, facts stored since then, and the exact total of the measure."""
        totals = None
        for name, (_, _, measure) in BATCHED_FACTS.items():
            total = F.coalesce(F.sum(F.col(measure).cast("decimal(28,2)")), F.lit(0)).cast("decimal(38,2)")
            rows = (self.facts(name).groupBy(BATCH).agg(F.count("*").alias("facts_appended"), total.alias("measure_total"))
                    .withColumn("table_name", F.lit(name)))
            totals = rows if totals is None else totals.unionByName(rows)
        so_far = Window.partitionBy("table_name").orderBy(BATCH)
        return totals.select(BATCH, "table_name", "facts_appended", F.sum("facts_appended").over(so_far).alias("facts_stored"), "measure_total")
