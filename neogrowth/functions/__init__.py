"""Column builders: scalar expressions that stay inside whole-stage code generation."""

from neogrowth.functions.dates import (
    age_in_days,
    epoch_millis,
    epoch_millis_text,
    millis_to_timestamp,
    parse_epoch_date,
)
from neogrowth.functions.missing import is_missing, first_missing
from neogrowth.functions.numbers import (
    grams_to_kg,
    parse_decimal,
    parse_integer,
    sentinel_to_null,
    week_bucket,
    week_start_day,
)
from neogrowth.functions.bands import (
    BAND_PALETTE,
    BAND_THRESHOLDS,
    band_struct,
    outlier_fences,
)

__all__ = [
    "age_in_days",
    "epoch_millis",
    "epoch_millis_text",
    "millis_to_timestamp",
    "parse_epoch_date",
    "is_missing",
    "first_missing",
    "grams_to_kg",
    "parse_decimal",
    "parse_integer",
    "sentinel_to_null",
    "week_bucket",
    "week_start_day",
    "BAND_PALETTE",
    "BAND_THRESHOLDS",
    "band_struct",
    "outlier_fences",
]
