"""Sensor queries: readings, rejects, the daily summary, temperature facts and reports.

Reports read a stored warehouse when given its ``root``; without one they load
the sensor area into a new folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.plans import sensors as P
from lakemart.queries.areas import stage_area, stored_tables
from lakemart.queries.lake import landing
from lakemart.schemas import STAGING_TABLES
from lakemart.sources.tables import read_table
from lakemart.storage import read_table_or_empty


def _files(spark: SparkSession, base: str) -> DataFrame:
    return P.sensor_files(landing(spark, base))


def read_sensor_csvs(spark: SparkSession, base: str) -> DataFrame:
    return P.read_sensor_csvs(_files(spark, base))


def sensor_reading_rejects(spark: SparkSession, base: str) -> DataFrame:
    return P.sensor_reading_rejects(_files(spark, base))


def accepted_sensor_readings(spark: SparkSession, base: str) -> DataFrame:
    return P.accepted_sensor_readings(_files(spark, base))


def stage_sensor_summary(spark: SparkSession, base: str) -> DataFrame:
    """Write the daily summary as table and CSV, and the rejects; return the stored rows."""
    layout = stage_area(spark, base, "sensors")
    name = "warehouse_daily_sensor_summary"
    return read_table_or_empty(spark, layout.staging(name), STAGING_TABLES[name]).orderBy("date", "zone_id")


def cold_zone_excursions(spark: SparkSession, base: str) -> DataFrame:
    return P.cold_zone_excursions(P.daily_sensor_summary(_files(spark, base)), read_table(spark, base, "zone_limits"))


def zone_reading_gaps(spark: SparkSession, base: str) -> DataFrame:
    return P.zone_reading_gaps(P.daily_sensor_summary(_files(spark, base)))


def zone_keys_over_batches(spark: SparkSession, base: str) -> DataFrame:
    return P.zone_keys_over_batches(_files(spark, base))


def _warehouse(spark: SparkSession, base: str, root: str | None = None):
    return stored_tables(spark, base, "sensors", root, "fact_warehouse_temperature", "dim_warehouse_zone", "dim_date")


def load_temperature_facts(spark: SparkSession, base: str) -> DataFrame:
    facts, _, _ = _warehouse(spark, base)
    return facts


def warehouse_temperatures(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    facts, zones, calendar = _warehouse(spark, base, root)
    return P.warehouse_temperatures(facts, calendar, zones)


def zone_temperature(spark: SparkSession, base: str, zone_name: str = "N1",
                     measurement_date=None, root: str | None = None) -> DataFrame:
    facts, zones, calendar = _warehouse(spark, base, root)
    temps = P.warehouse_temperatures(facts, calendar, zones, with_humidity=True)
    return P.zone_temperature(temps, zone_name, measurement_date)


def latest_zone_temperatures(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    facts, zones, calendar = _warehouse(spark, base, root)
    return P.latest_zone_temperatures(P.warehouse_temperatures(facts, calendar, zones,
                                                               with_humidity=True))
