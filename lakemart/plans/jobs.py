"""End-to-end jobs: the sales mart, the lake marts and the full warehouse refresh.

Every step writes a table and later steps read the written table back, which
cuts lineage (a lost executor recomputes from the last written table, not from
the raw files) and makes each step restartable.  Steps are idempotent:

* staged tables, exports, rejects and facts are replaced;
* dimensions are extended insert-if-absent, with new ids numbered by natural
  key after the stored maximum, so a rerun adds nothing and changes no id;
* lake files get deterministic names, so a rerun rewrites the same files.

A job stopped after any completed write and started again therefore ends
with the tables of one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.keys import extend_dimension, max_id, rows_to_insert
from lakemart.plans import financial as FIN
from lakemart.plans import lake as LAKE
from lakemart.plans import sales as SALES
from lakemart.plans import sensors as SENS
from lakemart.plans import social as SOC
from lakemart.plans.calendar import CALENDAR_END, CALENDAR_START, calendar_covering
from lakemart.schemas import (DIM_COMPANY, DIM_DATE, DIM_SENTIMENT_CATEGORY, DIM_WAREHOUSE_ZONE,
                              FACT_FINANCIAL, FACT_SALES, FACT_SOCIAL_MEDIA_SENTIMENT,
                              FACT_WAREHOUSE_TEMPERATURE, SENTIMENT_SEEDS, STAGING_TABLES,
                              WAREHOUSE_TABLES)
from lakemart.sources.tables import LEXICON_TABLE, SALES_SOURCE_TABLES, SourceTables
from lakemart.storage import (Layout, append_table, new_version, publish, read_table_or_empty, replace_table,
                              write_csv)

log = logging.getLogger(__name__)


class StopRequested(Exception):
    """Raised by a job asked to stop after a given step."""


def _table_hash(df: DataFrame) -> tuple:
    """Row count and an order-independent checksum of all columns (one pass, no shuffle)."""
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(20,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h")).first()
    return row["n"], row["h"]


def snapshot_source_tables(spark: SparkSession, tables: SourceTables, layout: Layout,
                           names=SALES_SOURCE_TABLES) -> DataFrame:
    """Copy each source table unchanged into staging; one status row per table.

    ``ok`` when the copy has the source's schema, row count and checksum
    (repeats kept); a table that fails is reported and the others go on.
    """
    rows = []
    for name in names:
        try:
            source = tables[name]
            replace_table(source, layout.source_copy(name))
            copy = spark.read.parquet(layout.source_copy(name))
            n_src, h_src = _table_hash(source)
            n_copy, h_copy = _table_hash(copy)
            same = copy.schema == source.schema and n_src == n_copy and h_src == h_copy
            rows.append((name, int(n_copy), "ok" if same else "failed"))
        except Exception as exc:  # one table's failure must not stop the others
            log.warning("snapshot of %s failed: %s", name, exc)
            rows.append((name, 0, "failed"))
    return spark.createDataFrame(rows, "table_name string, rows_copied bigint, status string")


def insert_missing(spark: SparkSession, batch: DataFrame, path: str, key_cols: list[str],
                   schema: str, order_cols=None) -> None:
    """Append the batch rows whose key is not stored yet (one per key)."""
    stored = read_table_or_empty(spark, path, schema)
    new_rows = rows_to_insert(batch, stored, key_cols, order_cols).select(*stored.columns)
    append_table(new_rows, path)


def extend_calendar(spark: SparkSession, layout: Layout, calendar: DataFrame) -> None:
    """Insert calendar days not yet stored."""
    insert_missing(spark, calendar, layout.warehouse("dim_date"), ["datekey"], DIM_DATE)


def _count(spark: SparkSession, path: str, schema: str) -> int:
    return read_table_or_empty(spark, path, schema).count()


# --------------------------------------------------------------------------
# Sales mart
# --------------------------------------------------------------------------

# Sales dimensions and their keys; an employee with two open assignments keeps one row.
SALES_DIMENSIONS = {"dim_product": "productid", "dim_customer": "customerid", "dim_store": "storeid",
                    "dim_vendor": "vendorid", "dim_employee": "employeeid"}


def build_sales_mart(spark: SparkSession, tables: SourceTables, layout: Layout,
                     append_facts: bool = False) -> DataFrame:
    """Snapshot the sources, load six dimensions insert-if-absent, then the sales fact.

    Returns one row per written table with its stored row count.  A source table
    that can't be copied stops the job before anything is loaded.
    """
    copied = snapshot_source_tables(spark, tables, layout).where("status <> 'ok'").collect()
    if copied:
        raise RuntimeError("Source tables not copied: " + ", ".join(r.table_name for r in copied))
    src = SALES.SalesSources(_SnapshotTables(spark, layout))
    extracts = src.dims()
    for name, key in SALES_DIMENSIONS.items():
        insert_missing(spark, extracts[name], layout.warehouse(name), [key], WAREHOUSE_TABLES[name])
    extend_calendar(spark, layout, calendar_covering(src.header(), "orderdate"))

    dims = {name: spark.read.parquet(layout.warehouse(name)) for name in SALES_DIMENSIONS}
    stored_calendar = spark.read.parquet(layout.warehouse("dim_date"))
    load_sales_facts(spark, SALES.sales_candidates(src, dims=dims, calendar=stored_calendar), layout, append_facts)

    names = list(SALES_DIMENSIONS) + ["dim_date", "fact_sales"]
    rows = [(n, _count(spark, layout.warehouse(n), WAREHOUSE_TABLES[n])) for n in names]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def load_sales_facts(spark: SparkSession, candidates: DataFrame, layout: Layout, append: bool) -> None:
    """Write the candidates with all keys to the sales fact and the others to its reject table."""
    # The candidates are written once; the fact and its rejects read them back.
    cand_path = layout.staging("fact_sales_candidates")
    replace_table(candidates, cand_path)
    written = spark.read.parquet(cand_path)
    fact_path = layout.warehouse("fact_sales")
    base = max_id(read_table_or_empty(spark, fact_path, FACT_SALES), "factid") + 1 if append else 1
    facts = SALES.fact_sales(SALES.kept_sales(written), id_base=base)
    (append_table if append else replace_table)(facts, fact_path)
    replace_table(SALES.rejected_sales(written), layout.rejects("fact_sales"))


class _SnapshotTables(SourceTables):
    """The staged source copies, read like source tables."""

    def __init__(self, spark: SparkSession, layout: Layout):
        super().__init__(spark, layout.root + "/tables/source")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base}/{name}")


# --------------------------------------------------------------------------
# Lake marts
# --------------------------------------------------------------------------

LAKE_AREAS = ("sensors", "social", "financial")


class LakeMartJob:
    """Ingest, classify, stage sensors, posts and reports, and load their facts.

    ``run(stop_after=step)`` stops after a named step (for controlled
    restarts); a later ``run()`` completes the job with identical results.
    """

    STEPS = ("ingest", "stage_sensors", "stage_social", "stage_financial", "calendar",
             "load_sensors", "load_social", "load_financial")

    def __init__(self, spark: SparkSession, landing: DataFrame, lexicon: DataFrame, layout: Layout, as_of: dt.date):
        self.spark = spark
        self.landing = landing
        self.lexicon = lexicon
        self.layout = layout
        self.as_of = as_of
        self.status: dict[str, str] = {}

    # Steps -----------------------------------------------------------------

    def ingest(self) -> None:
        """Copy the landing files; those whose copy failed take no part in later steps."""
        replace_table(LAKE.ingest_landing_files(self.landing, self.layout.lake), self.layout.manifest)
        failed = self.spark.read.parquet(self.layout.manifest).where(F.col("status") != "copied").select("path")
        if not failed.isEmpty():  # else the file bytes need no join
            self.landing = self.landing.join(failed, "path", "left_anti")

    def stage_sensors(self) -> None:
        lay = self.layout
        files = SENS.sensor_files(self.landing)
        readings = SENS.read_sensor_csvs(files)
        partials_path = lay.staging("sensor_daily_partials")
        replace_table(SENS.daily_partials(readings), partials_path)
        partials = self.spark.read.parquet(partials_path)
        rejects = SENS.sensor_reading_rejects(files)
        if partials.isEmpty():
            self.status["sensors"] = "empty"
            replace_table(rejects, lay.rejects("sensor_readings"))
            return
        summary = SENS.summary_from_partials(partials).orderBy("date", "zone_id")
        replace_table(summary, lay.staging("warehouse_daily_sensor_summary"))
        write_csv(self.spark.read.parquet(lay.staging("warehouse_daily_sensor_summary")),
                  lay.export("warehouse_daily_sensor_summary"))
        replace_table(rejects, lay.rejects("sensor_readings"))

    def stage_social(self) -> None:
        lay = self.layout
        posts = SOC.nonblank_posts(SOC.collect_posts(self.landing))
        if posts.isEmpty():
            self.status["social"] = "empty"
            return
        path = lay.staging("social_media_analysis_summary")
        replace_table(SOC.stage_posts(posts, self.as_of, self.lexicon), path)
        write_csv(self.spark.read.parquet(path).drop("top_words"), lay.export("social_media_analysis_summary"))

    def stage_financial(self) -> None:
        lay = self.layout
        staged, errors = FIN.financial_records_from_landing(self.landing)
        replace_table(errors, lay.rejects("unreadable_files"))
        if staged.isEmpty():
            self.status["financial"] = "empty"
            return
        path = lay.staging("financial_reports_summary")
        replace_table(staged, path)
        write_csv(self.spark.read.parquet(path), lay.export("financial_reports_summary"))

    def calendar(self) -> None:
        lay = self.layout
        dates = self.spark.createDataFrame([(self.as_of,)], "d date")
        summary = read_table_or_empty(self.spark, lay.staging("warehouse_daily_sensor_summary"),
                                      STAGING_TABLES["warehouse_daily_sensor_summary"])
        records = read_table_or_empty(self.spark, lay.staging("financial_reports_summary"),
                                      STAGING_TABLES["financial_reports_summary"])
        dates = dates.unionByName(summary.select(F.col("date").alias("d"))) \
            .unionByName(records.select(F.make_date("report_year", F.lit(1), F.lit(1)).alias("d")))
        extend_calendar(self.spark, lay, calendar_covering(dates, "d", CALENDAR_START, CALENDAR_END))

    def load_sensors(self) -> None:
        if self.status.get("sensors") == "empty":
            return
        lay = self.layout
        summary = self.spark.read.parquet(lay.staging("warehouse_daily_sensor_summary"))
        zones_path = lay.warehouse("dim_warehouse_zone")
        zones = read_table_or_empty(self.spark, zones_path, DIM_WAREHOUSE_ZONE)
        append_table(SENS.extend_zones(zones, summary), zones_path)
        facts = SENS.temperature_facts(summary, self.spark.read.parquet(zones_path))
        replace_table(facts.select((F.monotonically_increasing_id() + 1).alias("fact_temp_id"), "*"),
                      lay.warehouse("fact_warehouse_temperature"))

    def load_social(self) -> None:
        if self.status.get("social") == "empty":
            return
        lay = self.layout
        staged = self.spark.read.parquet(lay.staging("social_media_analysis_summary"))
        dim_path = lay.warehouse("dim_sentiment_category")
        seeds = self.spark.createDataFrame(list(SENTIMENT_SEEDS), DIM_SENTIMENT_CATEGORY)
        insert_missing(self.spark, seeds, dim_path, ["category_name"], DIM_SENTIMENT_CATEGORY)
        dim = self.spark.read.parquet(dim_path)
        labels = staged.select(SOC.normalize_label(F.col("sentiment_category")).alias("category_name"))
        append_table(extend_dimension(dim, labels, "category_name", "sentiment_id")
                     .select("sentiment_id", "category_name"), dim_path)
        facts = SOC.sentiment_facts(staged, self.spark.read.parquet(dim_path))
        replace_table(facts.select((F.monotonically_increasing_id() + 1).alias("fact_sentiment_id"), "*"),
                      lay.warehouse("fact_social_media_sentiment"))

    def load_financial(self) -> None:
        if self.status.get("financial") == "empty":
            return
        lay = self.layout
        records = self.spark.read.parquet(lay.staging("financial_reports_summary"))
        dim_path = lay.warehouse("dim_company")
        companies = read_table_or_empty(self.spark, dim_path, DIM_COMPANY)
        append_table(FIN.extend_companies(companies, records), dim_path)
        facts = FIN.financial_facts(records, self.spark.read.parquet(dim_path))
        replace_table(facts.select((F.monotonically_increasing_id() + 1).alias("fact_financial_id"), "*"),
                      lay.warehouse("fact_financial"))

    # Running the steps -----------------------------------------------------

    _AREA_OF = {"stage_sensors": "sensors", "load_sensors": "sensors", "stage_social": "social",
                "load_social": "social", "stage_financial": "financial", "load_financial": "financial"}

    def run_area(self, area: str) -> None:
        """Stage and load one area alone, straight from the landing files."""
        for step in (f"stage_{area}", "calendar", f"load_{area}"):
            getattr(self, step)()

    def run(self, stop_after: str | None = None) -> DataFrame:
        for step in self.STEPS:
            area = self._AREA_OF.get(step)
            if area and self.status.get(area) == "failed":
                continue
            try:
                getattr(self, step)()
            except Exception as exc:  # an area fails alone; ingest/calendar failures stop the job
                if area is None:
                    raise
                log.warning("lake step %s failed: %s", step, exc)
                self.status[area] = "failed"
            if stop_after == step:
                raise StopRequested(step)
        return self.report()

    def report(self) -> DataFrame:
        lay, spark = self.layout, self.spark
        staged = {
            "sensors": _count(spark, lay.staging("warehouse_daily_sensor_summary"),
                              STAGING_TABLES["warehouse_daily_sensor_summary"]),
            "social": _count(spark, lay.staging("social_media_analysis_summary"),
                             STAGING_TABLES["social_media_analysis_summary"]),
            "financial": _count(spark, lay.staging("financial_reports_summary"),
                                STAGING_TABLES["financial_reports_summary"]),
        }
        facts = {
            "sensors": _count(spark, lay.warehouse("fact_warehouse_temperature"), FACT_WAREHOUSE_TEMPERATURE),
            "social": _count(spark, lay.warehouse("fact_social_media_sentiment"), FACT_SOCIAL_MEDIA_SENTIMENT),
            "financial": _count(spark, lay.warehouse("fact_financial"), FACT_FINANCIAL),
        }
        rows = []
        for area in LAKE_AREAS:
            status = self.status.get(area, "ok")
            rows.append((area, status, staged[area] if status == "ok" else 0,
                         facts[area] if status == "ok" else 0))
        return spark.createDataFrame(rows, "area string, status string, rows_staged bigint, "
                                           "facts_loaded bigint")


def build_lake_marts(spark: SparkSession, landing: DataFrame, lexicon: DataFrame, layout: Layout, as_of: dt.date,
                     stop_after: str | None = None) -> DataFrame:
    """Run the lake job; one status row per area (sensors, social, financial)."""
    return LakeMartJob(spark, landing, lexicon, layout, as_of).run(stop_after)


# --------------------------------------------------------------------------
# Full refresh
# --------------------------------------------------------------------------

def create_tables(spark: SparkSession, layout: Layout) -> None:
    """Create every warehouse and staging table that does not exist yet, with its schema.

    Existing tables are left as they are (``ignore`` mode); the sentiment
    dimension gets its three seed members if they are missing.
    """
    for name, schema in WAREHOUSE_TABLES.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(layout.warehouse(name))
    for name, schema in STAGING_TABLES.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(layout.staging(name))
    seeds = spark.createDataFrame(list(SENTIMENT_SEEDS), DIM_SENTIMENT_CATEGORY)
    insert_missing(spark, seeds, layout.warehouse("dim_sentiment_category"), ["category_name"],
                   DIM_SENTIMENT_CATEGORY)


def warehouse_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    rows = [(n, _count(spark, layout.warehouse(n), s)) for n, s in WAREHOUSE_TABLES.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def refresh_warehouse(spark: SparkSession, tables: SourceTables, landing: DataFrame, root: str,
                      as_of: dt.date, stop_after: str | None = None) -> DataFrame:
    """Build sales mart and lake marts from nothing in a new folder under ``root``, then publish it.

    Readers go on with the warehouse published before until the new one is
    complete (see :func:`lakemart.storage.published`).  A refresh that fails or
    is stopped after a lake step publishes nothing and needs no repair.  Returns
    the row count of every warehouse table.
    """
    layout = new_version(root)
    create_tables(spark, layout)
    build_sales_mart(spark, tables, layout)
    failed = build_lake_marts(spark, landing, tables[LEXICON_TABLE], layout, as_of, stop_after).where("status = 'failed'").collect()
    if failed:
        raise RuntimeError("Lake areas not loaded: " + ", ".join(r.area for r in failed))
    publish(spark, root, layout)
    return warehouse_counts(spark, layout)
