"""Silver preparation from the stream of landed Bronze documents.

Files of landings may be read in any order, so the stream only sorts what arrives into folders by
landing date. The documents are then prepared in steps that follow the landing dates. A step judges
its landings exactly as batch preparation does. A unit is prepared once: from its earliest-landed
accepted document, unless it already has a Silver file or an earlier step prepared it. Rejected
documents leave the unit open.

The steps are recorded before the first of them runs. A restart finishes the recorded steps, each of
which writes its own folders anew, and only then looks at what has arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.parsing import key_date, key_location
from stratus.operators import payload
from stratus.schema import SILVER_SCHEMA
from stratus.sources.store import BUCKET, bucket_of, earlier_batches, materialize, read_or_empty, write_batch
from stratus.streaming.common import file_stream, run_available

DOCUMENTS_PER_STEP = 1_000_000
_LANDING = ("landing_id", "object_key", "landed_at", "body")
_ARRIVED = "landing_id long, object_key string, landed_at timestamp, body string, landed_on date, batch long"
_STEP = "step long, first_day date, last_day date, first_arrival long, last_arrival long"

LEDGER_SCHEMA = T.StructType([
    T.StructField("location_id", T.StringType()),
    T.StructField("business_date", T.DateType()),
    T.StructField("landing_id", T.LongType()),
])


def prepare_batch(
    spark: SparkSession,
    landings: DataFrame,
    batch_id: int,
    silver_units: DataFrame,
    root: str,
    granularity: str = "day",
) -> None:
    """Prepares the open units among the landings of one step; Silver rows are written
    partitioned by business-date bucket."""
    prepared_before = earlier_batches(spark, f"{root}/prepared", LEDGER_SCHEMA, batch_id)
    docs = landings.select(
        "landing_id",
        "object_key",
        "landed_at",
        "body",
        key_location(F.col("object_key")).alias("location_id"),
        key_date(F.col("object_key")).alias("business_date"),
    )
    unit = ["location_id", "business_date"]
    open_docs = docs.join(silver_units, unit, "left_anti").join(prepared_before.select(*unit), unit, "left_anti")
    judgement = materialize(payload.judged(open_docs))
    outcome = judgement.where(F.col("doc_first"))
    landed = open_docs.select("landing_id", "landed_at")
    first = (
        outcome.where(F.col("reason").isNull())
        .join(landed, "landing_id")
        .groupBy(*unit)
        .agg(F.min(F.struct("landed_at", "landing_id")).alias("_first"))
        .select(*unit, F.col("_first.landing_id").alias("landing_id"))
    )
    accepted = payload.accepted_rows(judgement)
    rows = payload.silver_rows(accepted.join(first.select("landing_id"), "landing_id", "left_semi"))
    bucketed = rows.withColumn(BUCKET, bucket_of(F.col("business_date"), granularity))
    write_batch(bucketed, f"{root}/silver", batch_id, BUCKET)
    write_batch(first, f"{root}/prepared", batch_id)
    rejected = payload.rejected_documents(judgement).select("landing_id", "object_key", *unit, "reason")
    write_batch(rejected, f"{root}/rejects", batch_id)


def new_steps(spark: SparkSession, root: str, documents: int) -> list:
    """Steps over everything that arrived since the last recorded ones, in the order of landing dates.

    A step takes whole landing dates (or months, as the stream sorts them), and further ones while it
    holds fewer than `documents` documents.
    """
    before = read_or_empty(spark, f"{root}/steps", _STEP).agg(F.max("step").alias("step"), F.max("last_arrival").alias("arrival")).first()
    arrived = read_or_empty(spark, f"{root}/landed", _ARRIVED).where(F.col("batch") > (-1 if before.arrival is None else before.arrival))
    days = arrived.groupBy("landed_on").agg(F.count("*").alias("n"), F.min("batch").alias("first"), F.max("batch").alias("last"))
    steps, size = [], documents
    listed = days.orderBy("landed_on").collect()  # one row per landing date
    arrivals = min((d["first"] for d in listed), default=None), max((d["last"] for d in listed), default=None)
    for day in listed:
        if size >= documents:
            steps.append([(before.step or 0) + len(steps) + 1, day.landed_on, None, *arrivals])
            size = 0
        steps[-1][2] = day.landed_on
        size += day.n
    return steps


def prepare_arrived(spark: SparkSession, silver_units: DataFrame, root: str, granularity: str, documents: int) -> None:
    """Prepares all landings that arrived and were not prepared yet, step by step."""
    while True:
        finished = read_or_empty(spark, f"{root}/finished", "step long")
        open_steps = read_or_empty(spark, f"{root}/steps", _STEP).join(finished, "step", "left_anti").orderBy("step").collect()
        for step in open_steps:
            arrived = read_or_empty(spark, f"{root}/landed", _ARRIVED).where(
                F.col("landed_on").between(step.first_day, step.last_day) & F.col("batch").between(step.first_arrival, step.last_arrival)
            )
            prepare_batch(spark, arrived.select(*_LANDING), step.step, silver_units, root, granularity)
            spark.createDataFrame([(step.step,)], "step long").write.mode("append").parquet(f"{root}/finished")
        steps = new_steps(spark, root, documents)
        if not steps:
            return
        spark.createDataFrame(steps, _STEP).coalesce(1).write.mode("append").parquet(f"{root}/steps")


def prepare_silver_stream(
    spark: SparkSession,
    source: str,
    silver_units: DataFrame,
    root: str,
    files_per_batch: int | None = None,
    granularity: str = "day",
    documents_per_step: int = DOCUMENTS_PER_STEP,
) -> DataFrame:
    """Runs the preparation stream over the landing files under `source`, in any file order,
    and returns every Silver row it has written under `root`."""
    stream = file_stream(spark, source, spark.read.parquet(source).schema, files_per_batch)

    def receive(rows: DataFrame, batch_id: int) -> None:
        dated = rows.select(*_LANDING, bucket_of(F.to_date("landed_at"), granularity).alias("landed_on"))
        write_batch(dated.repartitionByRange("landed_on", "landing_id"), f"{root}/landed", batch_id, "landed_on")

    run_available(stream, receive, f"{root}/checkpoint", f"prepare_silver_stream_{abs(hash(root))}")
    prepare_arrived(spark, silver_units, root, granularity, documents_per_step)
    return silver_output(spark, root)


def silver_output(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows written by the preparation stream, in Silver column order."""
    schema = T.StructType([*SILVER_SCHEMA.fields, T.StructField("business_date", T.DateType())])
    return read_or_empty(spark, f"{root}/silver", schema).select(*payload.SILVER_ROW_COLUMNS)


def rejects_output(spark: SparkSession, root: str) -> DataFrame:
    """Documents the preparation stream rejected, with the reason."""
    schema = T.StructType([
        T.StructField("landing_id", T.LongType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("business_date", T.DateType()),
        T.StructField("reason", T.StringType()),
        T.StructField("batch", T.LongType()),
    ])
    return read_or_empty(spark, f"{root}/rejects", schema)
