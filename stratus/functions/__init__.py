"""Column expressions: unit conversions, parsing, rounding and missing-value handling."""

from stratus.functions.units import (
    celsius_to_fahrenheit,
    cm_to_inches,
    hpa_to_inhg,
    kmh_to_mph,
    kmh_to_ms,
    mm_to_inches,
    observation_columns,
    whole_code,
)
from stratus.functions.parsing import (
    key_date,
    key_location,
    parse_utc_time,
    to_double,
)
from stratus.functions.numeric import decimal_round, nan_to_null, null_to_nan, utc_date

__all__ = [
    "celsius_to_fahrenheit",
    "cm_to_inches",
    "decimal_round",
    "hpa_to_inhg",
    "key_date",
    "key_location",
    "kmh_to_mph",
    "kmh_to_ms",
    "mm_to_inches",
    "nan_to_null",
    "null_to_nan",
    "observation_columns",
    "parse_utc_time",
    "to_double",
    "utc_date",
    "whole_code",
]
