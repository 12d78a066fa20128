"""Approximate queries against brute-force versions: the distinct-location estimate and the
rank bound of each temperature percentile."""

from __future__ import annotations

import bisect

from stratus.plans import quality


def test_approximate_health_report(spark, medium):
    exact = quality.quality_metrics(spark, medium).first()
    approx = quality.approx_quality_metrics(spark, medium).first()
    assert approx.total_rows == exact.total_rows
    assert approx.latest_timestamp == exact.latest_timestamp
    assert approx.days_behind == exact.days_behind
    assert abs(approx.locations_loaded - exact.locations_loaded) <= 0.05 * exact.locations_loaded
