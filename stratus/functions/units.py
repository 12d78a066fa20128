"""Unit conversions. Constants and operation order are fixed; nothing is rounded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.schema import VARIABLES


def celsius_to_fahrenheit(c: Column) -> Column:
    return c * 9.0 / 5.0 + 32.0


def mm_to_inches(mm: Column) -> Column:
    return mm / 25.4


def cm_to_inches(cm: Column) -> Column:
    return cm / 2.54


def kmh_to_mph(kmh: Column) -> Column:
    return kmh * 0.621371


def kmh_to_ms(kmh: Column) -> Column:
    return kmh / 3.6


def hpa_to_inhg(hpa: Column) -> Column:
    return hpa * 0.02953


def whole_code(code: Column) -> Column:
    """Weather code as an integer when it is a whole number; fractional or missing gives null."""
    return F.when(code == F.floor(code), code.try_cast("int"))


# Conversions by the units that end two column names.
CONVERSIONS = {
    ("c", "f"): celsius_to_fahrenheit,
    ("mm", "in"): mm_to_inches,
    ("cm", "in"): cm_to_inches,
    ("kmh", "mph"): kmh_to_mph,
    ("kmh", "ms"): kmh_to_ms,
    ("hpa", "inhg"): hpa_to_inhg,
}


def _unit(column: str) -> str:
    return column.rpartition("_")[2]


def observation_columns(raw: dict[str, Column], variables: dict[str, tuple[str, ...]] = VARIABLES) -> list[Column]:
    """The Silver measures that the variable table lists, from double columns keyed by archive variable."""
    out = []
    for name, (base, *derived) in variables.items():
        value = whole_code(raw[name]) if base == "weather_code" else raw[name]
        out.append(value.alias(base))
        out += [CONVERSIONS[_unit(base), _unit(column)](value).alias(column) for column in derived]
    return out
