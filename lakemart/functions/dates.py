"""Date and timestamp column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sensor timestamp: four-digit year, two-digit month and day, a one- or
# two-digit hour, two-digit minutes and seconds.
READING_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}$"


def date_key(col: Column) -> Column:
    """Date (or timestamp) -> integer ``yyyyMMdd``; null stays null."""
    d = col.cast("date")
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")



def year_start_key(year_col: Column) -> Column:
    """Report year -> date key of 1 January of that year."""
    return (year_col.cast("int") * 10000 + 101).cast("int")


def reading_timestamp(col: Column) -> Column:
    """Parse ``yyyy-MM-dd H:mm:ss`` text to ``timestamp_ntz``.

    The shape is checked first; the cast then rejects impossible calendar
    values (30 February, hour 25), so anything else gives null.
    """
    shaped = col.rlike(READING_TS_PATTERN)
    return F.when(shaped, col.try_cast("timestamp_ntz"))
