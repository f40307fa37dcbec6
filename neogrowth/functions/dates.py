"""Document dates and corrected ages.

Document stores export dates as ``{"$date": {"$numberLong": "<epoch ms>"}}``.
Dates are kept as epoch milliseconds for arithmetic (cheap, exact, and free of
any time zone) and turned into UTC wall-clock ``timestamp_ntz`` values only
for output.  Nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch offset, in milliseconds, that is accepted in either direction.
# It is the range of a signed 64-bit count of nanoseconds.
MAX_EPOCH_MILLIS = 9_223_372_036_854

MILLIS_PER_DAY = 86_400_000


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_millis_text(date_doc: Column) -> Column:
    """The ``$numberLong`` text inside an extended-JSON date struct (null if any level is missing)."""
    return date_doc.getField("$date").getField("$numberLong")


def epoch_millis(raw: Column) -> Column:
    """Epoch-millisecond text to a long.

    Only an optional ``-`` followed by digits is accepted, within
    +-MAX_EPOCH_MILLIS.  Empty text, ``NaN``, ISO dates, decimals, scientific
    notation and out-of-range values give null instead of failing the job.
    """
    millis = raw.try_cast("long")
    # Nearly all texts are the number's own notation, which is cheaper to compare than to match; zeros may lead in others.
    whole = (millis.cast("string") == raw) | raw.rlike(r"^-?[0-9]+\z")
    return F.when(millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS) & whole, millis)


def millis_to_timestamp(millis: Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", millis, _epoch())


def parse_epoch_date(raw: Column) -> Column:
    """Epoch-millisecond text to a UTC wall-clock ``timestamp_ntz`` (null when malformed or out of range)."""
    return millis_to_timestamp(epoch_millis(raw))


def age_in_days(event_millis: Column, birth_millis: Column, gestational_days: Column) -> Column:
    """Corrected age: whole 24-hour periods from birth to the event, floored, plus gestational age.

    Both instants are epoch milliseconds.  Flooring goes toward minus infinity,
    so 12 hours before birth counts as -1 and 23:00 to 01:00 the next day
    counts as 0 (not a calendar-date difference).  The millisecond difference
    is below 2^53, so the division is exact enough that flooring never errs.
    """
    elapsed = event_millis - birth_millis
    return (F.floor(elapsed / F.lit(MILLIS_PER_DAY)) + gestational_days).cast("long")
