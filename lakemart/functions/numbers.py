"""Numeric column functions: exact money arithmetic, rounding, amount parsing."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as written in a CSV cell: optional sign, digits,
# optional fraction.
DECIMAL_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Measures are held exactly with twelve fraction digits.
MEASURE_TYPE = "decimal(30,12)"


def parse_measure(col: Column) -> Column:
    """Text cell -> exact decimal, null when empty or not a plain number."""
    return F.when(col.rlike(DECIMAL_TEXT_PATTERN), col.try_cast(MEASURE_TYPE))


def mean_half_even(total: Column, count: Column, places: int = 2) -> Column:
    """Exact ``total / count`` rounded to ``places`` decimals, ties to even, as double.

    ``total`` is the exact decimal sum of :data:`MEASURE_TYPE` values and
    ``count`` their number.  The quotient is rounded with integer arithmetic
    (floor quotient and exact remainder), so no intermediate rounding can fake
    or hide a tie.  Casts keep every step inside 38 digits, where Spark does
    not trim fraction digits.  Null when ``count`` is zero or null.
    """
    scaled = total.cast("decimal(33,12)") * F.lit(10 ** places).cast("decimal(3,0)")
    magnitude = F.abs(scaled)
    n = count.cast("decimal(20,0)")
    guess = F.floor(magnitude / n)
    # The division is rounded half-up at 13 digits, so the floor can only be
    # one too high; the exact remainder tells.
    quotient = F.when(magnitude - (guess * n).cast("decimal(25,0)") < 0, guess - 1).otherwise(guess)
    remainder = magnitude - (quotient * n).cast("decimal(25,0)")
    half = n / F.lit(2).cast("decimal(1,0)")
    up = (remainder > half) | ((remainder == half) & (quotient % 2 == 1))
    rounded = F.when(up, quotient + 1).otherwise(quotient).cast("double")
    signed = F.when(scaled < 0, -rounded).otherwise(rounded)
    return F.when(n > 0, signed / F.lit(float(10 ** places)))


def line_total(qty: Column, price: Column, discount: Column) -> Column:
    """``qty * (price - discount)``: the discount is an amount, exact decimal."""
    return (qty.cast("decimal(10,0)") * (price - discount)).cast("decimal(38,4)")


def line_total_rate(qty: Column, price: Column, discount_rate: Column) -> Column:
    """``qty * price * (1 - rate)``: the discount applied as a rate, exact.

    Operand precisions are chosen so the product fits decimal(38,8) without
    Spark trimming fraction digits.
    """
    gross = qty.cast("decimal(10,0)") * price.cast("decimal(18,4)")
    keep = (F.lit(1).cast("decimal(1,0)") - discount_rate).cast("decimal(8,4)")
    return (gross * keep).cast("decimal(38,8)")



def parse_idr_amount(col: Column) -> Column:
    """``IDR 1,2 Triliun`` -> 1200000000000 (bigint).

    Takes the first run of digits, dots and commas; dots are thousands
    separators and are deleted; the comma is the decimal point.  The number is
    multiplied by the first scale word present and truncated.  Text without a
    run, or a run that is not a number after the rewrite (``1,2,3``), is null.
    """
    run = F.regexp_extract(col, r"[\d.,]+", 0)
    number_text = F.translate(F.regexp_replace(run, r"\.", ""), ",", ".")
    number = F.when(number_text.rlike(r"^[0-9]*\.?[0-9]+$|^[0-9]+\.$"),
                    number_text.try_cast("decimal(38,12)"))
    lowered = F.lower(col)
    scale = F.when(lowered.contains("triliun"), F.lit(10 ** 12)) \
        .when(lowered.contains("miliar"), F.lit(10 ** 9)) \
        .when(lowered.contains("juta"), F.lit(10 ** 6)) \
        .otherwise(F.lit(1))
    amount = (number * scale.cast("decimal(13,0)"))
    return F.when(run != "", F.floor(amount).try_cast("bigint"))


def parse_grouped_int(col: Column) -> Column:
    """``1,234,567`` -> 1234567 (bigint); commas are thousands separators."""
    return F.regexp_replace(col, ",", "").try_cast("bigint")


@cache
def _decimal_digits() -> tuple[str, str]:
    """Every character that counts as a decimal digit, and the ASCII digit of the same value."""
    digits = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isdecimal()]
    return "".join(digits), "".join(str(unicodedata.decimal(c)) for c in digits)


def parse_year(col: Column) -> Column:
    """A year in the digits of any script as an int; anything else is null."""
    return F.translate(col, *_decimal_digits()).try_cast("int")
