"""Archive fetch with an injected transport: envelopes, retries with backoff, failures as rows."""

from __future__ import annotations

import json

from stratus.operators import payload, runs
from stratus.sources import archive, bronze, tables


class FlakyArchive:
    """Made-up archive for the test: fails the first call for every second location, then
    answers with two hourly values per variable."""

    def __init__(self):
        self.calls = {}

    def __call__(self, lat, lon, day, variables):
        key = (lat, lon, day)
        self.calls[key] = self.calls.get(key, 0) + 1
        if int(abs(lat) * 1000) % 2 == 0 and self.calls[key] == 1:
            raise TimeoutError("archive busy")
        hourly = {"time": [f"{day}T00:00", f"{day}T01:00"]}
        hourly.update({v: [1.0, 2.0] for v in variables})
        return {"elevation": 10.0, "hourly": hourly, "timezone": "GMT"}


def test_retries_wait_with_doubling_backoff():
    waits = []
    calls = {"n": 0}

    def transport(*_):
        calls["n"] += 1
        raise ConnectionError("down")

    response, error, used = archive.fetch_with_retries(transport, 1.0, 2.0, "2024-01-01", ["t"], sleep=waits.append)
    assert response is None and used == 5 and "down" in error
    assert waits == [5.0, 10.0, 20.0, 40.0]


def test_fetched_documents_prepare_into_silver_rows(spark, small, scratch_dir):
    catalog = tables.site_catalog(spark, small)
    manifest = runs.unit_manifest(tables.collect_runs(spark, small), catalog)
    fetched = archive.fetch_units(manifest, catalog, FlakyArchive(), concurrency=2, pause=0.0,
                                  sleep=lambda s: None, clock=lambda: "2025-01-01T05:30:00")
    rows = fetched.collect()
    assert rows and all(r.body is not None and r.error is None for r in rows)
    doc = json.loads(rows[0].body)
    assert sorted(doc) == ["_ingest_metadata", "business_date", "location", "response", "source"]
    written = archive.write_bronze(fetched, f"{scratch_dir}/bronze")
    landings = written.selectExpr(
        "monotonically_increasing_id() AS landing_id", "bronze_key AS object_key",
        "current_timestamp() AS landed_at", "body",
    )
    prepared = payload.prepare_rows(bronze.current_documents(landings))
    assert prepared.count() == 2 * landings.select("object_key").distinct().count()


def test_rewriting_a_unit_keeps_other_units_of_the_date(spark, small, scratch_dir):
    catalog = tables.site_catalog(spark, small)
    manifest = runs.unit_manifest(tables.collect_runs(spark, small), catalog)
    fetch = dict(concurrency=2, pause=0.0, sleep=lambda s: None, clock=lambda: "2025-01-01T05:30:00")
    path = f"{scratch_dir}/bronze"
    archive.write_bronze(archive.fetch_units(manifest, catalog, FlakyArchive(), **fetch), path)
    before = spark.read.parquet(path).count()
    one = manifest.orderBy("bronze_key").limit(1)
    archive.write_bronze(archive.fetch_units(one, catalog, FlakyArchive(), **fetch), path)
    assert spark.read.parquet(path).count() == before
    assert spark.read.parquet(path).select("bronze_key").distinct().count() == before
