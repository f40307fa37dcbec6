"""Spreadsheet cells, units and the weekly age axis."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cell text spreadsheet tools write for a missing value.
SHEET_NULL_SENTINEL = "#NULL!"

# A decimal number: optional sign, digits, optional point and digits, optional exponent.  White space
# (space, tab, line feed, vertical tab, form feed, return) may surround it.
DECIMAL_PATTERN = r"^[ \t\n\x0B\f\r]*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*\z"

DAYS_PER_WEEK = 7


def sentinel_to_null(cell: Column) -> Column:
    """Null where the cell is exactly the spreadsheet null sentinel; every other value unchanged."""
    return F.when(cell != F.lit(SHEET_NULL_SENTINEL), cell)


def parse_decimal(cell: Column) -> Column:
    """Cell text to double: surrounding white space is ignored; anything but a decimal number gives null."""
    return F.when(cell.rlike(DECIMAL_PATTERN), cell.try_cast("double"))


def parse_integer(cell: Column) -> Column:
    """Cell text to a 64-bit integer, truncating toward zero ('1337.0' and ' 1337 ' give 1337).

    Whole numbers are converted exactly; decimals go through double.  Text that
    is not a decimal number, or that does not fit, gives null.
    """
    exact = cell.try_cast("long")
    truncated = cell.try_cast("double").try_cast("long")
    return F.when(cell.rlike(DECIMAL_PATTERN), F.coalesce(exact, truncated))


def grams_to_kg(grams: Column) -> Column:
    """Weight in kilograms, as the growth curves use it."""
    return grams / F.lit(1000)


def week_bucket(days: Column) -> Column:
    """Week number of an age in days, rounding toward minus infinity (day -1 is week -1)."""
    return F.floor(days / F.lit(DAYS_PER_WEEK)).cast("long")


def week_start_day(week: Column) -> Column:
    """First day of a week on the age axis."""
    return (week * F.lit(DAYS_PER_WEEK)).cast("long")
