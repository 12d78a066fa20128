"""The daily chain for one logical time: collection, preparation and publishing.

Each stage is gated on the complete output of the one before and writes its own tables. A stage that
finished is recorded, so a run that stopped or failed a gate goes on from there when it is repeated.
Collection itself is `sources.archive`; here it means that the documents have landed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.config import ensure_utc, new_work_dir, path_exists
from stratus.functions.parsing import key_date, key_location
from stratus.operators import gold, runs
from stratus.plans import jobs
from stratus.schema import SILVER_SCHEMA
from stratus.sources import silver, tables
from stratus.sources.gold_table import initialise_gold, loaded_files
from stratus.sources.store import materialize, read_or_empty

STAGES = ("collect", "prepare", "publish")
REPORT_SCHEMA = "stage string, expected bigint, present bigint, rows bigint, passed boolean"
_DONE_SCHEMA = f"logical_time timestamp, finished_at timestamp, {REPORT_SCHEMA}"
_UNIT = ["location_id", "business_date"]


def latest_logical_time(collect_runs: DataFrame):
    """The most recent logical time among the runs (one value)."""
    return collect_runs.agg(F.max("logical_time")).first()[0]


class DailyChain:
    """One logical time's chain over the tables of `folder`, writing under `root`.

    `root` holds the Silver table, the observation table `gold`, `catalog`, the relations under
    `serve`, and `stages`, the record of finished stages. All logical times share them.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str, logical_time, load_time, granularity: str) -> None:
        self.spark, self.folder, self.root, self.when, self.granularity = spark, folder, root, logical_time, granularity
        self.load_time = load_time or dt.datetime.now(dt.UTC)
        self.catalog = tables.site_catalog(spark, folder)
        todays = tables.collect_runs(spark, folder).where(F.col("logical_time") == F.lit(logical_time))
        self.expected = materialize(runs.unit_manifest(todays, self.catalog).select(*_UNIT, "bronze_key").distinct())
        self.n_expected = self.expected.count()

    def collect(self) -> tuple[int, int | None]:
        """(units present, rows written): documents of the expected units that have landed."""
        keys = tables.bronze_landings(self.spark, self.folder).select(F.col("object_key").alias("bronze_key"))
        return self.expected.join(keys, "bronze_key", "left_semi").count(), None

    def files(self) -> DataFrame:
        """Rows of the expected units' Silver files: those in place before and those prepared here."""
        old = tables.silver_obs(self.spark, self.folder)
        units = old.withColumns({"_location": key_location(F.col("file_key")), "business_date": key_date(F.col("file_key"))})
        mine = units.join(self.expected.select(F.col("location_id").alias("_location"), "business_date"), ["_location", "business_date"], "left_semi")
        days = [r.business_date for r in self.expected.select("business_date").distinct().collect()]  # one per logical time
        new = jobs.read_silver(self.spark, f"{self.root}/silver", min(days, default=None), max(days, default=None))
        new = new.join(self.expected, _UNIT, "left_semi")
        columns = ["file_key", *SILVER_SCHEMA.fieldNames()]
        return mine.withColumn("weather_code", F.col("weather_code").cast("int")).select(*columns).unionByName(new.select(*columns))

    def prepare(self) -> tuple[int, int | None]:
        """Silver rows of the expected units that have none yet."""
        report = jobs.prepare_into(self.spark, self.folder, f"{self.root}/silver", check_gates=False, units=self.expected)
        return silver.silver_units(self.files()).count(), report.counts["rows_prepared"]

    def publish(self) -> tuple[int, int | None]:
        """Loads the units' files, then rebuilds the serve relations."""
        gold_dir = f"{self.root}/gold"
        if not path_exists(self.spark, gold_dir):
            initialise_gold(gold.gold_state(tables.gold_obs(self.spark, self.folder), "stored"), gold_dir, self.granularity)
        files = materialize(self.files())
        report = jobs.publish_files(
            self.spark, files, self.catalog, gold_dir, f"{self.root}/catalog", f"{self.root}/serve", self.load_time,
            self.load_time.date(), self.granularity,
        )
        usable = files.join(report.files, "file_key", "left_anti")
        loaded = loaded_files(self.spark, gold_dir).join(usable.select("file_key").distinct(), "file_key", "left_semi")
        return loaded.count(), usable.count()

    def run(self) -> DataFrame:
        """Runs the stages that have not finished yet; returns the report of all three."""
        record = f"{self.root}/stages"
        done = read_or_empty(self.spark, record, _DONE_SCHEMA).where(F.col("logical_time") == F.lit(self.when))
        report = {r.stage: (r.stage, r.expected, r.present, r.rows, r.passed) for r in done.collect()}
        for stage in STAGES:
            if stage in report:
                continue
            present, rows = getattr(self, stage)()
            report[stage] = (stage, self.n_expected, present, rows, present >= self.n_expected)
            if not report[stage][-1]:
                break
            entry = (self.when, dt.datetime.now(dt.UTC), *report[stage])
            self.spark.createDataFrame([entry], _DONE_SCHEMA).write.mode("append").parquet(record)
        skipped = {stage: (stage, self.n_expected, None, None, False) for stage in STAGES}
        return self.spark.createDataFrame([(skipped | report)[stage] for stage in STAGES], REPORT_SCHEMA)


def run_chain(
    spark: SparkSession, folder: str, root: str, logical_time=None, load_time: dt.datetime | None = None, granularity: str = "day"
) -> DataFrame:
    """Runs the chain for the runs of `logical_time` (default: the latest), writing under `root`.

    Reports each stage: expected units, units present after it, rows it wrote, and whether its gate
    passed. A failed gate skips the later stages. A second call does only what has not finished.
    Without any run there is nothing to do and no report.
    """
    ensure_utc(spark)
    when = logical_time or latest_logical_time(tables.collect_runs(spark, folder))
    if when is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return DailyChain(spark, folder, root, when, load_time, granularity).run()


def daily_run_chain(spark: SparkSession, folder: str) -> DataFrame:
    """The gated chain for the latest logical time among the collection runs, in a fresh folder."""
    return run_chain(spark, folder, new_work_dir(spark, "daily"), granularity="month")
