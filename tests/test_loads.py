"""Loading Silver files into the stored table, adding measures to it, and rebuilding it from nothing."""

from __future__ import annotations

import glob
import os

import pytest

from stratus.plans import jobs, rebuild
from stratus.sources import tables
from tests import folders
from tests.folders import landing, silver, utc, write_folder


def test_one_day_of_silver_reads_one_partition(spark, scratch_dir, capsys):
    landed = [landing(i, "a", i, [1.0]) for i in (1, 2, 3)]
    folder = write_folder(spark, f"{scratch_dir}/in", site_catalog=folders.catalog("a"), bronze_landings=landed)
    report = jobs.prepare_into(spark, folder, f"{scratch_dir}/silver", check_gates=False)
    assert report.counts == {"units_prepared": 3, "rows_prepared": 3, "units_rejected": 0}
    one = jobs.read_silver(spark, f"{scratch_dir}/silver", utc(2).date(), utc(2).date())
    assert [r.file_key for r in one.collect()] == [folders.key("silver", "a", 2)]
    one.explain()
    assert "PartitionFilters: [isnotnull(business_date" in capsys.readouterr().out


def test_preparing_nothing_passes_the_gates(spark, scratch_dir):
    folder = write_folder(spark, f"{scratch_dir}/in", site_catalog=folders.catalog("a"), collect_runs=[folders.run(2)],
                          silver_obs=silver("a", 1, [1.0]), bronze_landings=[landing(1, "a", 1, [1.0])])
    report = jobs.prepare_into(spark, folder, f"{scratch_dir}/silver")
    assert report.rows.count() == 0 and report.counts["units_prepared"] == 0


def test_rebuild_covers_every_loaded_unit(spark, small):
    got = rebuild.history_rebuild(spark, small)
    assert got.select("location_id").distinct().join(tables.site_catalog(spark, small), "location_id", "left_anti").isEmpty()
