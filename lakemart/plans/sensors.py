"""Warehouse sensors: CSV readings -> checked readings -> daily zone summary -> facts.

Sensor files come in several header shapes (zoned readings, possibly with
reordered columns; single-sensor logs without a zone; date-only logs).  Each
file is parsed by its own header inside the JVM, so columns line up by name;
a single ``read.csv`` over all files would line them up by position.

The daily summary is one aggregation keyed by (date, zone) with partial
aggregation before the shuffle, so a hot zone costs no more than a cold one.
Means are exact decimals rounded half to even.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.dates import date_key, reading_timestamp
from lakemart.functions.files import category
from lakemart.functions.numbers import DECIMAL_TEXT_PATTERN, mean_half_even, parse_measure
from lakemart.functions.text import file_name
from lakemart.operators.keys import extend_dimension
from lakemart.operators.ranking import consecutive_ids
from lakemart.sources.csv_text import csv_fields, csv_records
from lakemart.sources.landing import utf8_text

# Header names a sensor file may carry; others are dropped.
SENSOR_COLUMNS = ("timestamp", "zone_id", "temperature_c", "humidity_percent", "temperature", "date")


def sensor_files(landing: DataFrame) -> DataFrame:
    """Landing files of category sensors, whatever their extension, with their bytes."""
    return landing.select("path", "modified_at", "content") \
        .where(category(file_name(F.col("path"))) == "sensors")


def _parsed_files(files: DataFrame) -> DataFrame:
    text = utf8_text(F.col("content"))
    records = csv_records(text)
    return files.select("path", "modified_at", text.isNotNull().alias("decoded"),
                        records.alias("records"))


def read_sensor_csvs(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per data record of every readable sensor file, columns lined up by header name.

    Values are the text as written (untrimmed); empty cells are null.
    ``line_no`` numbers a file's records from 1, blank lines skipped.  File
    columns named in ``keep`` (such as ``modified_at``) are carried along.
    """
    parsed = _parsed_files(files).where(F.col("decoded") & (F.size("records") > 0))
    with_header = parsed.select("path", *keep, csv_fields(F.get(F.col("records"), 0)).alias("header"),
                                F.slice("records", 2, 1 << 30).alias("data"))
    # Header positions are resolved once per file, fields once per record.
    positions = with_header.select(
        "path", *keep, "data",
        *[F.array_position("header", F.lit(c)).alias(f"_at_{c}") for c in SENSOR_COLUMNS])
    # explode_outer: a plain explode makes Spark infer a size(array) > 0 filter
    # that re-evaluates the whole parse below the projection.
    exploded = positions.select("*", F.posexplode_outer("data").alias("pos", "record")) \
        .where(F.col("pos").isNotNull()).drop("data")
    split = exploded.select("*", csv_fields(F.col("record")).alias("fields"))
    return split.select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), *keep,
        *[F.when(F.col(f"_at_{c}") > 0, F.get(F.col("fields"), (F.col(f"_at_{c}") - 1).cast("int")))
          .alias(c) for c in SENSOR_COLUMNS])


def unreadable_sensor_files(files: DataFrame) -> DataFrame:
    """Sensor files that yield no rows: not UTF-8, or no header line."""
    parsed = _parsed_files(files)
    return parsed.where(~F.col("decoded") | (F.size("records") == 0)) \
        .select("path", F.lit(None).cast("int").alias("line_no"), F.lit("file").alias("reason"))


def _reason(readings: DataFrame):
    ts = reading_timestamp(F.col("timestamp"))
    return F.when(ts.isNull(), F.lit("timestamp")).when(F.col("zone_id").isNull(), F.lit("zone"))


def sensor_reading_rejects(files: DataFrame) -> DataFrame:
    """Rows (and whole files) the daily summary cannot use, with the reason.

    ``file``: not UTF-8 or no header; ``timestamp``: missing or not a real
    ``yyyy-MM-dd H:mm:ss``; ``zone``: no zone.  A row failing both checks is a
    ``timestamp`` reject.
    """
    readings = read_sensor_csvs(files)
    rows = readings.select("path", "line_no", _reason(readings).alias("reason")) \
        .where(F.col("reason").isNotNull())
    return rows.unionByName(unreadable_sensor_files(files))


def accepted_sensor_readings(files: DataFrame) -> DataFrame:
    """Typed readings that pass the checks, one row per accepted record.

    Measures are doubles, null when the cell is empty or not a plain number
    (``NA``, ``N/A``, ``null``, ``-``); zones are kept exactly as written.
    """
    return _accepted(read_sensor_csvs(files)).select(
        "path", "line_no", "reading_ts", "date", "zone_id",
        F.when(F.col("temperature_c").rlike(DECIMAL_TEXT_PATTERN),
               F.col("temperature_c").try_cast("double")).alias("temperature_c"),
        F.when(F.col("humidity_percent").rlike(DECIMAL_TEXT_PATTERN),
               F.col("humidity_percent").try_cast("double")).alias("humidity_percent"))


def _accepted(readings: DataFrame) -> DataFrame:
    ts = reading_timestamp(F.col("timestamp"))
    return readings.where(_reason(readings).isNull()) \
        .withColumn("reading_ts", ts).withColumn("date", ts.cast("date"))


def daily_partials(readings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Exact per (date, zone_id) sums and counts of accepted readings, apart for each value of the columns ``by``.

    Partial aggregates add up: the summary of several batches is the summary
    of their summed partials (see the streaming summary).
    """
    acc = _accepted(readings)
    temp = parse_measure(F.col("temperature_c"))
    hum = parse_measure(F.col("humidity_percent"))
    return acc.groupBy(*by, "date", "zone_id").agg(
        F.sum(temp).alias("temp_sum"), F.count(temp).alias("temp_n"),
        F.sum(hum).alias("hum_sum"), F.count(hum).alias("hum_n"))


def summary_from_partials(partials: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Daily means (2 places, ties to even) from summed partials."""
    total = partials.groupBy(*by, "date", "zone_id").agg(
        F.sum("temp_sum").alias("temp_sum"), F.sum("temp_n").alias("temp_n"),
        F.sum("hum_sum").alias("hum_sum"), F.sum("hum_n").alias("hum_n"))
    return total.select(*by, "date", "zone_id",
                        mean_half_even(F.col("temp_sum"), F.col("temp_n")).alias("avg_temperature_c"),
                        mean_half_even(F.col("hum_sum"), F.col("hum_n")).alias("avg_humidity_percent"))


def daily_sensor_summary(files: DataFrame) -> DataFrame:
    """Mean temperature and humidity per (date, zone_id), sorted by key.

    The second aggregation runs on the first one's output, which is already
    partitioned by (date, zone_id), so it adds no shuffle.
    """
    return summary_from_partials(daily_partials(read_sensor_csvs(files))).orderBy("date", "zone_id")


# --------------------------------------------------------------------------
# Warehouse loads and reports
# --------------------------------------------------------------------------

def temperature_facts(summary: DataFrame, zones: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One fact per summary row: date key, zone id, the two means (no row id yet), and the columns ``keep``."""
    z = zones.select(F.col("zone_name").alias("_zn"), F.col("zone_id").alias("_zid"))
    return (summary.join(z, summary.zone_id == z._zn, "inner")
            .select(date_key(F.col("date")).alias("datekey"), F.col("_zid").alias("zone_id"),
                    "avg_temperature_c", "avg_humidity_percent", *keep))


def extend_zones(zones: DataFrame, summary: DataFrame, first: str | None = None) -> DataFrame:
    """New zone dimension rows for zone names in ``summary`` not yet stored, numbered by the column ``first``, then by name."""
    names = summary.withColumn("zone_name", F.col("zone_id"))
    return extend_dimension(zones, names, "zone_name", "zone_id", first)


def warehouse_temperatures(facts: DataFrame, calendar: DataFrame, zones: DataFrame,
                           with_humidity: bool = False) -> DataFrame:
    """Temperature facts with their calendar date and zone name."""
    cal = calendar.select("datekey", F.col("fulldate").alias("measurement_date"))
    z = zones.select(F.col("zone_id").alias("_zid"), "zone_name")
    joined = facts.join(cal, "datekey", "inner").join(z, facts.zone_id == z._zid, "inner")
    cols = ["measurement_date", "zone_name", "avg_temperature_c"]
    if with_humidity:
        cols.append("avg_humidity_percent")
    return joined.select(*cols)


def zone_temperature(temps: DataFrame, zone_name: str, measurement_date=None) -> DataFrame:
    """One zone's daily means (exact zone match), on one date or on every date."""
    out = temps.where(F.col("zone_name") == F.lit(zone_name))
    if measurement_date is not None:
        out = out.where(F.col("measurement_date") == F.lit(measurement_date))
    return out.select("measurement_date", "zone_name", "avg_temperature_c", "avg_humidity_percent")


def latest_zone_temperatures(temps: DataFrame) -> DataFrame:
    """Per zone: latest date, and the latest non-null temperature and humidity, each on its own."""
    def latest(value: str):
        packed = F.struct(F.when(F.col(value).isNotNull(), F.col("measurement_date")).alias("d"),
                          F.col(value).alias("v"))
        return F.max(packed)["v"].alias(value)
    return temps.groupBy("zone_name").agg(F.max("measurement_date").alias("latest_date"),
                                          latest("avg_temperature_c"), latest("avg_humidity_percent"))


def zone_keys_over_batches(files: DataFrame) -> DataFrame:
    """Zone surrogate keys as monthly batches of sensor files would assign them.

    Batches are calendar months of the files' ``modified_at``, oldest first;
    each batch numbers its new zones after the current maximum in code-point
    order.  That equals numbering every zone by (first month seen, name), which
    is computed here directly: one aggregation and one distributed numbering.
    """
    readings = read_sensor_csvs(files, keep=("modified_at",))
    first = (_accepted(readings)
             .groupBy(F.col("zone_id").alias("zone_name"))
             .agg(F.min(F.date_format("modified_at", "yyyy-MM")).alias("first_month")))
    return consecutive_ids(first, ["first_month", "zone_name"], "zone_id", start=1) \
        .select("zone_name", "zone_id", "first_month")


COLD_ZONE_PREFIXES = ("CR", "FZ")


def cold_zone_excursions(summary: DataFrame, limits: DataFrame) -> DataFrame:
    """Days on which a cold zone's mean temperature leaves its band; a null limit leaves that side open."""
    prefix = F.substring("zone_name", 1, 2)
    mean = F.col("avg_temperature_c").cast("decimal(18,2)")
    outside = (mean < F.col("min_temperature_c")) | (mean > F.col("max_temperature_c"))
    return (summary.withColumnRenamed("zone_id", "zone_name").join(limits, "zone_name")
            .where(prefix.isin(*COLD_ZONE_PREFIXES) & outside)
            .select(F.col("date").alias("measurement_date"), "zone_name", "avg_temperature_c", "min_temperature_c", "max_temperature_c"))


def zone_reading_gaps(summary: DataFrame) -> DataFrame:
    """Runs of days without a temperature between two measured days of a zone.

    A zone has one row a day at most, so its window stays small.
    """
    following = F.lead("date").over(Window.partitionBy("zone_id").orderBy("date"))
    days = F.datediff("next", "date") - 1
    return (summary.where("avg_temperature_c is not null").select("zone_id", "date", following.alias("next")).where(days > 0)
            .select(F.col("zone_id").alias("zone_name"), F.date_add("date", 1).alias("gap_start"),
                    F.date_sub("next", 1).alias("gap_end"), days.alias("gap_days")))
