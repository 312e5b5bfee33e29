"""The shared calendar dimension (``dim_date``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.dates import date_key

# Default calendar span; jobs extend the end to the data they load.
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)


def dim_date(spark_or_df, start: dt.date | Column = CALENDAR_START,
             end: dt.date | Column = CALENDAR_END) -> DataFrame:
    """Calendar: one row per day from ``start`` to ``end``, both included.

    ``spark_or_df`` is a SparkSession, or a one-row DataFrame whose columns the
    ``start`` / ``end`` Column expressions may refer to (so the end can come
    from an aggregate of the data without a driver round trip).
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    end_col = end if isinstance(end, Column) else F.lit(end)
    base = spark_or_df.range(1) if not isinstance(spark_or_df, DataFrame) else spark_or_df
    days = base.select(F.explode(F.sequence(start_col, end_col, F.expr("interval 1 day")))
                       .alias("fulldate"))
    return days.select(date_key(F.col("fulldate")).alias("datekey"), "fulldate",
                       F.dayofmonth("fulldate").alias("day"), F.month("fulldate").alias("month"),
                       F.year("fulldate").alias("year"))


def calendar_through_latest_year(dates: DataFrame, column: str,
                                 start: dt.date = CALENDAR_START,
                                 min_end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar from ``start`` to 31 December of the latest year in ``dates[column]``.

    The calendar never ends before ``min_end``.  The latest year is an
    aggregate, so the calendar is sized to the data without collecting it.
    """
    latest = dates.agg(F.max(F.year(F.col(column))).alias("latest_year"))
    end = F.make_date(F.greatest(F.coalesce(F.col("latest_year"), F.lit(min_end.year)),
                                 F.lit(min_end.year)), F.lit(12), F.lit(31))
    return dim_date(latest, F.lit(start), end)


def calendar_covering(dates: DataFrame, column: str, start: dt.date = CALENDAR_START,
                      min_end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar from the earlier of ``start`` and the first year of the data to its last year.

    Both ends come from one aggregate of the data, so no date is outside it.
    """
    bounds = dates.agg(F.min(F.year(F.col(column))).alias("first_year"),
                       F.max(F.year(F.col(column))).alias("latest_year"))
    first = F.make_date(F.least(F.coalesce(F.col("first_year"), F.lit(start.year)), F.lit(start.year)),
                        F.lit(1), F.lit(1))
    first = F.when(F.col("first_year") < F.lit(start.year), first).otherwise(F.lit(start))
    end = F.make_date(F.greatest(F.coalesce(F.col("latest_year"), F.lit(min_end.year)),
                                 F.lit(min_end.year)), F.lit(12), F.lit(31))
    return dim_date(bounds, first, end)
