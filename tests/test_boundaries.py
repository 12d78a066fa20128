"""Hand-computed boundary cases on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import decimal_round, parse_utc_time, whole_code
from stratus.functions.units import celsius_to_fahrenheit, cm_to_inches, hpa_to_inhg, kmh_to_mph, kmh_to_ms, mm_to_inches
from stratus.operators import gold, payload, quality, serve
from stratus.schema import GOLD_COLUMNS, MEASURES, RAW_VARIABLES
from stratus.sources import bronze

UTC = dt.timezone.utc


def one(spark, expr, value, kind="double"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first().r


def test_unit_conversions(spark):
    assert one(spark, celsius_to_fahrenheit, 20.0) == 68.0
    assert math.isclose(one(spark, mm_to_inches, 25.4), 1.0)
    assert math.isclose(one(spark, cm_to_inches, 2.54), 1.0)
    assert math.isclose(one(spark, kmh_to_mph, 36.0), 22.369356)
    assert math.isclose(one(spark, kmh_to_ms, 36.0), 10.0)
    assert math.isclose(one(spark, hpa_to_inhg, 1000.0), 29.53)


@pytest.mark.parametrize("value,expected", [(3.0, 3), (3.7, None), (None, None), (-1.0, -1)])
def test_weather_code_whole_values_only(spark, value, expected):
    assert one(spark, whole_code, value) == expected


@pytest.mark.parametrize("text,expected", [
    ("2026-03-14T05:30", dt.datetime(2026, 3, 14, 5, 30)),
    ("2026-03-14T05:30+02:00", dt.datetime(2026, 3, 14, 3, 30)),
    ("2026-03-14T05:30:15Z", dt.datetime(2026, 3, 14, 5, 30, 15)),
    ("junk", None), ("", None), ("2026-02-30T01:00", None), ("n/a", None),
])
def test_time_parsing(spark, text, expected):
    assert one(spark, parse_utc_time, text, "string") == expected


@pytest.mark.parametrize("value,places,expected", [(1.005, 2, 1.01), (-0.125, 2, -0.13), (2.5, 0, 3.0), (None, 1, None)])
def test_decimal_rounding_half_away_from_zero(spark, value, places, expected):
    assert one(spark, lambda c: decimal_round(c, places), value) == expected


def document(times, **arrays):
    """A made-up Bronze document body for the tests."""
    hourly = {"time": times, **arrays}
    return json.dumps({"location": {"id": "x"}, "business_date": "2026-03-14",
                       "response": {"elevation": 1.0, "hourly": hourly}})


def landings(spark, bodies):
    rows = [(i + 1, f"wx_hourly_bronze/location=loc{i}/2026/20260314.json", dt.datetime(2026, 3, 15, 5, 30), b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "landing_id bigint, object_key string, landed_at timestamp, body string")


def test_first_position_wins_for_a_repeated_time(spark):
    body = document(["2026-03-14T00:00", "2026-03-14T00:00", "2026-03-14T01:00"], temperature_2m=[10, 99, 5])
    rows = payload.prepare_rows(bronze.current_documents(landings(spark, [body]))).orderBy("timestamp").collect()
    assert [r.temperature_c for r in rows] == [10.0, 5.0]


def test_reject_reasons_in_order(spark):
    bodies = [
        '{"truncated": [1, 2',
        json.dumps({"response": {"hourly": {}}}),
        json.dumps({"response": {"hourly": {"temperature_2m": [1]}}}),
        document(["2026-03-14T00:00", "2026-03-14T01:00"], temperature_2m=[1]),
        document(["2026-03-14T00:00", "2026-03-14T01:00", "2026-03-14T02:00"], temperature_2m=[None, None, 3]),
        document(["2026-03-14T00:00", "2026-03-14T01:00"], temperature_2m=[None, 3]),
        document(["2026-03-14T00:00"], rain=[1]),
    ]
    got = {r.location_id: r.reason for r in payload.rejects(bronze.current_documents(landings(spark, bodies))).collect()}
    assert got == {
        "loc0": "unparseable", "loc1": "empty", "loc2": "no_time", "loc3": "unequal_lengths",
        "loc4": "temperature_nulls", "loc6": "temperature_nulls",
    }


def test_null_gate_passes_exactly_half(spark):
    half = document(["2026-03-14T00:00", "2026-03-14T01:00"], temperature_2m=[None, 3])
    rows = payload.prepare_rows(bronze.current_documents(landings(spark, [half])))
    assert rows.count() == 2


def test_numeric_text_and_missing_variables(spark):
    body = document(["2026-03-14T00:00"], temperature_2m=["87.0"], weather_code=[2.5], dew_point_2m=[1])
    row = payload.prepare_rows(bronze.current_documents(landings(spark, [body]))).first()
    assert row.temperature_c == 87.0 and row.weather_code is None and row.pressure_hpa is None


def obs(spark, rows):
    """Observation rows from (location, timestamp, temperature, precipitation, wind, gust) tuples."""
    schema = T.StructType([T.StructField(c, T.TimestampType() if c in ("timestamp", "ingested_at") else
                                         T.StringType() if c == "location_id" else
                                         T.IntegerType() if c == "weather_code" else T.DoubleType())
                           for c in GOLD_COLUMNS])
    full = []
    for loc, ts, temp, precip, wind, gust in rows:
        values = {m: None for m in MEASURES}
        values.update(temperature_c=temp, precipitation_mm=precip, wind_speed_kmh=wind, wind_gusts_kmh=gust)
        full.append((loc, ts, *[values[m] for m in MEASURES], dt.datetime(2026, 1, 1)))
    return spark.createDataFrame(full, schema)


def catalog(spark, ids=("a",)):
    return spark.createDataFrame([(i, i.upper(), 1.0, 2.0, "UTC", "C", 3.0) for i in ids],
                                 "location_id string, name string, latitude double, longitude double, "
                                 "timezone string, country string, elevation double")


def test_extreme_thresholds_are_strict_and_null_flags_stay_null(spark):
    rows = [("a", dt.datetime(2026, 1, 1, 0), 35.0, 10.0, 89.0, 117.0),
            ("a", dt.datetime(2026, 1, 1, 1), 35.1, None, None, None)]
    events = serve.extreme_events(obs(spark, rows), catalog(spark)).collect()
    assert len(events) == 1 and events[0].is_heat_extreme and events[0].is_strong_wind is None


def test_means_of_means_and_sample_spread(spark):
    rows = [("a", dt.datetime(2026, 1, 1, 0), 10.0, 0.0, 1.0, 1.0),
            ("a", dt.datetime(2026, 1, 1, 1), 20.0, 0.0, 1.0, 1.0),
            ("a", dt.datetime(2026, 1, 2, 0), 30.0, 0.0, 1.0, 1.0)]
    o = obs(spark, rows)
    daily = serve.daily_summary(o, catalog(spark))
    d = {r.date.day: r for r in daily.collect()}
    assert math.isclose(d[1].stddev_temp_c, 7.0710678, rel_tol=1e-6) and d[2].stddev_temp_c is None
    m = serve.monthly_summary(daily).first()
    assert m.avg_temp_c == 22.5
    s = serve.location_stats(o, catalog(spark)).first()
    assert s.mean_temp_c == 20.0 and s.stddev_temp_c == 10.0
    v = serve.climate_volatility(daily).first()
    assert v.stddev_temp_c == 10.607 and v.temp_range_c == 20.0


def test_rainy_and_heavy_rain_days(spark):
    totals = [0.75, 1.0, 49.75, 50.0]
    rows = [("a", dt.datetime(2026, 1, i + 1), 1.0, t, 1.0, 1.0) for i, t in enumerate(totals)]
    daily = serve.daily_summary(obs(spark, rows), catalog(spark))
    assert serve.heavy_rain_events(daily).count() == 1
    assert serve.monthly_summary(daily).first().rainy_days == 3


def test_heatwave_runs_need_consecutive_hot_days(spark):
    means = {0: 36, 1: 37, 2: 38.5, 3: 35, 4: 36, 5: 36, 7: 36}
    start = dt.datetime(2026, 1, 30)
    rows = [("a", start + dt.timedelta(days=k), float(v), 0.0, 1.0, 1.0) for k, v in means.items()]
    periods = serve.heatwave_periods(serve.daily_summary(obs(spark, rows), catalog(spark))).collect()
    assert len(periods) == 1
    p = periods[0]
    assert (p.start_date, p.end_date, p.consecutive_days, p.peak_temp_c, p.mean_temp_c) == (
        dt.date(2026, 1, 30), dt.date(2026, 2, 1), 3, 38.5, 37.17)


def test_nan_mode_counts_missing_values(spark):
    rows = [("a", dt.datetime(2026, 1, 1, 0), 20.0, 0.0, 1.0, 1.0), ("a", dt.datetime(2026, 1, 1, 1), float("nan"), 0.0, 1.0, 1.0)]
    o = obs(spark, rows)
    default = serve.daily_summary(gold.missing_as_null(o), catalog(spark)).first()
    assert default.avg_temp_c == 20.0 and default.valid_temp_records == 1
    nan = serve.daily_summary(gold.missing_as_nan(o), catalog(spark)).first()
    assert math.isnan(nan.avg_temp_c) and nan.valid_temp_records == 2
    assert serve.extreme_events(gold.missing_as_nan(o), catalog(spark)).count() == 1
    assert serve.extreme_events(gold.missing_as_null(o), catalog(spark)).count() == 0


def test_health_report_of_an_empty_table(spark):
    empty = obs(spark, [])
    r = quality.quality_metrics(empty, dt.date(2026, 1, 1)).first()
    assert (r.total_rows, r.locations_loaded, r.latest_timestamp, r.days_behind) == (0, 0, None, None)


def test_every_expected_variable_is_read(spark):
    body = document(["2026-03-14T00:00"], **{v: [1] for v in RAW_VARIABLES})
    row = payload.prepare_rows(bronze.current_documents(landings(spark, [body]))).first()
    assert row.et0_mm == 1.0 and row.weather_code == 1 and row.cloud_cover_pct == 1.0
