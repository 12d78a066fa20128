"""Small made-up folders of input tables for tests of whole jobs."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json

from pyspark.sql import functions as F

from stratus.schema import CATALOG_SCHEMA, GOLD_SCHEMA, MEASURES, RAW_VARIABLES

SCHEMAS = {
    "site_catalog": CATALOG_SCHEMA,
    "site_updates": "update_id long, location_id string, name string, latitude double, longitude double, timezone string, "
    "country string, elevation double, received_at timestamp",
    "collect_runs": "run_key long, run_id string, logical_time timestamp, trigger string, target_ids string",
    "bronze_landings": "landing_id long, object_key string, landed_at timestamp, body string",
    "silver_obs": "file_key string, location_id string, timestamp timestamp, " + ", ".join(f"{m} {'long' if m == 'weather_code' else 'double'}" for m in MEASURES),
    "gold_obs": GOLD_SCHEMA,
    "archive_replies": "reply_id long, location_id string, request_date string, attempt int, status int, body string",
}


def utc(day: int, hour: int = 0) -> dt.datetime:
    """An hour in May 2024."""
    return dt.datetime(2024, 5, day, tzinfo=dt.UTC) + dt.timedelta(hours=hour)


def key(layer: str, location: str, day: int) -> str:
    return f"wx_hourly_{layer}/location={location}/2024/202405{day:02d}.{'json' if layer == 'bronze' else 'parquet'}"


def document(location: str, day: int, temperatures: list, start: int = 0, **more: list) -> str:
    """A Bronze document with one value an hour; other variables are 1."""
    times = [utc(day, start + i).strftime("%Y-%m-%dT%H:%M") for i in range(len(temperatures))]
    hourly = {"time": times} | {v: [1.0] * len(times) for v in RAW_VARIABLES} | {"temperature_2m": temperatures} | more
    return json.dumps({"business_date": f"2024-05-{day:02d}", "location": {"id": location}, "response": {"hourly": hourly}})


def catalog(*ids: str) -> list[tuple]:
    return [(i, i.upper(), 1.0, 2.0, "UTC", None, None) for i in ids]


def run(day: int, targets: str | None = None) -> tuple:
    """A run that collects the day before `day`."""
    return day, f"run{day}", utc(day, 5), "scheduled", targets


def landing(number: int, location: str, day: int, *args, **kw) -> tuple:
    return number, key("bronze", location, day), utc(day + 1, number), document(location, day, *args, **kw)


def silver(location: str, day: int, temperatures: list, start: int = 0) -> list[tuple]:
    rest = (None,) * (len(MEASURES) - 1)
    return [(key("silver", location, day), location, utc(day, start + i), t, *rest) for i, t in enumerate(temperatures)]


def gold(location: str, day: int, temperatures: list, loaded: int = 20) -> list[tuple]:
    rest = (None,) * (len(MEASURES) - 1)
    return [(location, utc(day, i), t, *rest, utc(loaded)) for i, t in enumerate(temperatures)]


def write_folder(spark, path: str, **rows: list[tuple]) -> str:
    """A folder with all tables; those not named are empty."""
    for name, schema in SCHEMAS.items():
        table = spark.createDataFrame(rows.get(name, []), schema).coalesce(1)
        table.write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    return path


def temperatures(table) -> dict:
    """(location, day of May, hour) -> temperature."""
    rows = table.select("location_id", F.dayofmonth("timestamp").alias("d"), F.hour("timestamp").alias("h"), "temperature_c").collect()
    assert len({tuple(r[:3]) for r in rows}) == len(rows)
    return {tuple(r[:3]): r.temperature_c for r in rows}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()
