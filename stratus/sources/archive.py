"""Collection from the external weather archive into Bronze documents.

The expected units of a run are fetched by Python tasks (`mapInPandas`); the number of
partitions caps how many requests run at once. The transport is injected: a callable
taking (latitude, longitude, date text, variables) and returning the decoded response.
Each request is retried with exponential backoff; a unit that still fails comes back as a
row with its error, for the readiness gate to report, instead of failing the job.

Spark may re-run a task, so the documents are written once and read back (`write_bronze`)
rather than reused from the fetching plan.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.schema import CATALOG_COLUMNS, CATALOG_SCHEMA, RAW_VARIABLES
from stratus.sources.store import materialize, read_or_empty, read_partitions, replace_partitions

# Request settings of the archive: attempts per unit, first backoff (doubling), pause after success.
MAX_ATTEMPTS = 5
FIRST_BACKOFF_SECONDS = 5.0
PAUSE_SECONDS = 1.5
SOURCE_NAME = "hist-archive"
DATASET = "wx_hourly_archive"

Transport = Callable[[float, float, str, list[str]], dict]

def fetch_with_retries(
    transport: Transport,
    latitude: float,
    longitude: float,
    day: str,
    variables: list[str],
    attempts: int = MAX_ATTEMPTS,
    backoff: float = FIRST_BACKOFF_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[dict | None, str | None, int]:
    """(response, error, attempts used); waits backoff * 2**i between attempts."""
    error = None
    for i in range(attempts):
        try:
            return transport(latitude, longitude, day, variables), None, i + 1
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            if i + 1 < attempts:
                sleep(backoff * (2 ** i))
    return None, error, attempts


_ANSWERS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("bronze_key", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("fetched_at", T.StringType()),
    T.StructField("business_date", T.DateType()),
    *CATALOG_SCHEMA.fields,
])


def enveloped(answers: DataFrame) -> DataFrame:
    """The Bronze documents of answered units: compact JSON with sorted keys at every level.

    `answers` has the unit, its catalog attributes, the archive's `response` text and `fetched_at`
    (both may be null). Values keep their meaning; numbers may be written differently (1 for 1.0).
    """
    date = F.date_format("business_date", "yyyy-MM-dd").alias("business_date")
    origin = F.struct(date, F.lit(DATASET).alias("dataset"), "fetched_at", "location_id", "run_id").alias("_ingest_metadata")
    location = F.struct("country", "elevation", F.col("location_id").alias("id"), "latitude", "longitude", "name", "timezone").alias("location")
    document = F.struct(origin, date, location, F.try_parse_json("response").alias("response"), F.lit(SOURCE_NAME).alias("source"))
    body = F.when(F.col("response").isNotNull(), F.to_json(document, {"ignoreNullFields": "false"})).alias("body")
    return answers.select("run_id", "location_id", "business_date", "bronze_key", body, "error", F.col("attempts").cast("int"))


def _units(manifest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each expected unit once, for the first run that expects it, with its catalog attributes."""
    wanted = manifest.groupBy("location_id", "business_date", "bronze_key").agg(F.min("run_id").alias("run_id"))
    return wanted.join(catalog.select(*CATALOG_COLUMNS), "location_id")


def fetch_units(
    manifest: DataFrame,
    catalog: DataFrame,
    transport: Transport,
    concurrency: int = 3,
    clock: Callable[[], str] | None = None,
    pause: float = PAUSE_SECONDS,
    backoff: float = FIRST_BACKOFF_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Fetches every unit of `manifest` (run_id, location_id, business_date, bronze_key) and
    returns one row per unit with its document body or error. A unit that several runs expect
    is fetched once, for the first of them."""
    units = _units(manifest, catalog)
    now = clock or (lambda: time.strftime("%Y-%m-%dT%H:%M:%S", time.gmtime()))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers = []
            for unit in batch.itertuples(index=False):
                response, error, used = fetch_with_retries(
                    transport, unit.latitude, unit.longitude, str(unit.business_date), list(RAW_VARIABLES), backoff=backoff, sleep=sleep
                )
                if response is not None:
                    sleep(pause)
                answers.append((None if response is None else json.dumps(response), error, used, now()))
            added = pd.DataFrame(answers, columns=["response", "error", "attempts", "fetched_at"], index=batch.index)
            yield pd.concat([batch, added], axis=1)[_ANSWERS.fieldNames()]

    return enveloped(units.repartition(concurrency).mapInPandas(fetch, _ANSWERS))


def collect_replies(manifest: DataFrame, catalog: DataFrame, replies: DataFrame, fetched_at: str | None = None) -> DataFrame:
    """Bronze documents of every unit of `manifest`, from recorded archive replies.

    `replies` has one row per request (location_id, request_date, attempt, status, body). A unit
    takes its first reply with status 200 and a whole JSON object within MAX_ATTEMPTS requests;
    otherwise its body is null and `error` says what the last request gave. The replies do not say
    when they were fetched; `fetched_at` is written into the documents if it is known.
    """
    tried = replies.where(F.col("attempt").between(1, MAX_ATTEMPTS)).withColumn("business_date", F.to_date("request_date"))
    good = (F.col("status") == 200) & F.json_object_keys("body").isNotNull() & F.get_json_object("body", "$.hourly").isNotNull()
    answers = tried.groupBy("location_id", "business_date").agg(
        F.min_by("body", F.when(good, F.col("attempt"))).alias("response"),
        F.coalesce(F.min(F.when(good, F.col("attempt"))), F.max("attempt")).alias("attempts"),
        F.max_by(F.coalesce(F.col("status").cast("string"), F.lit("no reply")), "attempt").alias("last"),
    )
    units = _units(manifest, catalog).join(answers, ["location_id", "business_date"], "left")
    return enveloped(units.withColumns({
        "error": F.when(F.col("response").isNull(), F.coalesce("last", F.lit("no request"))),
        "attempts": F.coalesce("attempts", F.lit(0)),
        "fetched_at": F.lit(fetched_at).cast("string"),
    }))


def write_bronze(fetched: DataFrame, path: str) -> DataFrame:
    """Writes fetched documents (object key and body) as Parquet partitioned by business
    date, replacing earlier documents of the same units only: other units of the touched
    dates are kept. Returns the table read back."""
    spark = fetched.sparkSession
    # The fetch runs once: everything below reads its stored result.
    found = materialize(fetched).where(F.col("body").isNotNull())
    docs = found.groupBy("bronze_key").agg(F.min_by(F.struct("body", "business_date"), "run_id").alias("d"))
    docs = docs.select("bronze_key", "d.body", "d.business_date")
    schema = T.StructType([
        T.StructField("bronze_key", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("business_date", T.DateType()),
    ])
    dates = docs.select("business_date").distinct()
    kept = read_partitions(spark, path, schema, "business_date", dates).join(
        docs.select("bronze_key"), "bronze_key", "left_anti"
    )
    merged = materialize(kept.unionByName(docs))
    replace_partitions(merged, path, "business_date", "bronze_key")
    return read_or_empty(spark, path, schema)
