"""Loads of one lake area (sensors, social, financial) into a warehouse folder, for reports on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakemart.plans.jobs import LakeMartJob
from lakemart.queries.lake import landing
from lakemart.schemas import WAREHOUSE_TABLES
from lakemart.session import new_run_folder
from lakemart.sources.tables import LEXICON_TABLE, read_table
from lakemart.storage import Layout, published, read_table_or_empty

# Run date of staged posts unless one is given.
DEFAULT_AS_OF = dt.date(2026, 4, 1)


def _job(spark: SparkSession, base: str, area: str, as_of: dt.date) -> LakeMartJob:
    lexicon = read_table(spark, base, LEXICON_TABLE) if area == "social" else None
    return LakeMartJob(spark, landing(spark, base), lexicon, Layout(new_run_folder(spark, area)), as_of)


def stage_area(spark: SparkSession, base: str, area: str, as_of: dt.date = DEFAULT_AS_OF) -> Layout:
    """Write the staged table, CSV export and rejects of one area to a new folder."""
    job = _job(spark, base, area, as_of)
    getattr(job, f"stage_{area}")()
    return job.layout


def stored_tables(spark: SparkSession, base: str, area: str, root: str | None, *names: str,
                  as_of: dt.date = DEFAULT_AS_OF) -> list[DataFrame]:
    """Warehouse tables of an area, from ``root`` if given, else from a load into a new folder."""
    if root:
        layout = published(spark, root)
    else:
        job = _job(spark, base, area, as_of)
        job.run_area(area)
        layout = job.layout
    return [read_table_or_empty(spark, layout.warehouse(n), WAREHOUSE_TABLES[n]) for n in names]
