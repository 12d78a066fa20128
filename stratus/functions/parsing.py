"""Parsing of archive time texts, numeric texts and object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archive times: minute precision, optional seconds, optional zone offset or Z.
TIME_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss][XXX]"

# Object keys: <prefix>/location=<id>/<yyyy>/<yyyymmdd>.<ext>
_KEY_LOCATION = r"location=([^/]+)/"
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_KEY_DATE = r"/([0-9]{8})\.[A-Za-z]+$"


def parse_utc_time(text: Column) -> Column:
    """Time text read as UTC; unreadable text or an impossible instant gives null."""
    return F.try_to_timestamp(text, F.lit(TIME_PATTERN))


def to_double(text: Column) -> Column:
    """JSON number or numeric text as double; anything else is null.

    A plain cast also reads "NaN", "Infinity" and suffixes such as "1.5f", which are no numbers here.
    """
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def key_location(key: Column) -> Column:
    """Location id from an object key's location=<id> directory (null if absent)."""
    return F.nullif(F.regexp_extract(key, _KEY_LOCATION, 1), F.lit(""))


def key_date(key: Column) -> Column:
    """Business date from the yyyymmdd file name of an object key (null if absent)."""
    return F.try_to_date(F.nullif(F.regexp_extract(key, _KEY_DATE, 1), F.lit("")), "yyyyMMdd")
