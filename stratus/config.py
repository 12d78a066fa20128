"""Session settings and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every stratus job relies on: UTC days, adaptive execution with skew handling.
SESSION_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


# Starting points for a large cluster (hundreds of executors, tens of TB of observations):
# many shuffle partitions that adaptive execution coalesces to the advisory size, and skew
# splitting for joins on busy stations and days.
CLUSTER_SETTINGS: dict[str, str] = {
    "spark.sql.shuffle.partitions": "16384",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}


# Most bytes of files, and of shuffled rows, that one task takes. Observations grow about thirty times
# between a Parquet file and the rows that a task sorts, so this keeps a sort to a few hundred MB.
TASK_BYTES = 16 << 20
# Bytes of an observation file whose rows make one shuffle partition; Spark joins partitions that turn out small.
PARTITION_BYTES = 4 << 20


def build_session(master: str | None = None, app: str = "stratus", **extra: str) -> SparkSession:
    """A session with the stratus settings; `extra` adds or overrides settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: days, months and years are UTC calendar buckets."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_tasks(spark: SparkSession, path: str) -> None:
    """Have no task read or sort more than TASK_BYTES of the observations at `path`, however many there are.

    Shuffled rows are dealt into more partitions the larger the files are, as a partition is never
    split for a sort. A session that already asks for smaller tasks keeps its settings.
    """
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        if byte_count(spark.conf.get(key)) > TASK_BYTES:
            spark.conf.set(key, str(TASK_BYTES))
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    needed = -(-stored_bytes(spark, path) // PARTITION_BYTES)
    if needed > int(spark.conf.get(key, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(key, str(needed))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of the files under a path or glob, through the Hadoop file system of the session."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(files.getContentSummary(found.getPath()).getLength() for found in files.globStatus(p) or [])


def byte_count(size: str) -> int:
    """Bytes of a size setting such as `134217728b`, `128m` or `128MB`."""
    digits, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(digits) << 10 * " kmgtp".index(unit or " ")


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints: the session's spark.checkpoint.dir.

    On a local master with no folder configured, a fresh folder is made and registered as
    the checkpoint folder. A cluster without spark.checkpoint.dir is a configuration error:
    a machine-local folder would not be visible to the executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for stratus jobs")
        folder = tempfile.mkdtemp(prefix="stratus-work-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the work root (not created here)."""
    root = work_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the session.

    A path without a scheme is looked up where Spark would read it, in the default file system.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
