"""Bronze documents: one JSON document per unit, landed as rows of (landing_id, object_key,
landed_at, body).

Documents are parsed with a fixed schema (no inference). A rerun lands the same object key
again; the current document of a key is the latest landing (ties: larger landing_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.parsing import key_date, key_location, parse_utc_time
from stratus.schema import BRONZE_DOCUMENT_SCHEMA


def is_corrupt(body: Column) -> Column:
    """True when the body is not one complete JSON object."""
    return F.json_object_keys(body).isNull()


def parse_documents(landings: DataFrame) -> DataFrame:
    """Adds `doc` (the parsed document; null fields when unreadable) and `is_corrupt`."""
    return landings.withColumns({
        "is_corrupt": is_corrupt(F.col("body")),
        "doc": F.from_json(F.col("body"), BRONZE_DOCUMENT_SCHEMA),
    })


def hourly(doc: Column) -> Column:
    return doc["response"]["hourly"]


def bronze_scan(landings: DataFrame) -> DataFrame:
    """Every landing with its envelope fields read under the fixed schema."""
    parsed = parse_documents(landings)
    doc = F.when(~F.col("is_corrupt"), F.col("doc"))
    h = hourly(doc)
    time = h["time"]
    variables = F.array_sort(F.filter(F.map_keys(h), lambda k: k != F.lit("time")))
    return parsed.select(
        "landing_id",
        "object_key",
        "landed_at",
        "is_corrupt",
        doc["location"]["id"].alias("location_id"),
        F.try_to_date(doc["business_date"], "yyyy-MM-dd").alias("business_date"),
        doc["_ingest_metadata"]["run_id"].alias("run_id"),
        parse_utc_time(doc["_ingest_metadata"]["fetched_at"]).alias("fetched_at"),
        doc["response"]["elevation"].alias("api_elevation"),
        F.when(time.isNotNull(), F.size(time)).cast("int").alias("n_times"),
        F.coalesce(variables, F.array().cast("array<string>")).alias("variables"),
    )


def current_documents(landings: DataFrame) -> DataFrame:
    """The current document of every object key, with its unit and landing count.

    Only (object_key, landed_at, landing_id) go through the aggregation, with partial
    aggregation before the shuffle, so a key landed many times costs one partial row per
    task. Bodies are then fetched by a join on the unique landing_id.
    """
    return with_bodies(bronze_current(landings), landings)


def with_bodies(current: DataFrame, landings: DataFrame) -> DataFrame:
    """Attaches document bodies to selected landings by the unique landing_id.

    Selections (current documents, pending units) are made on narrow key columns first;
    this join is the last step before per-document work, which then stays partitioned by
    landing_id.
    """
    return current.join(landings.select("landing_id", "body"), "landing_id")


def bronze_current(landings: DataFrame) -> DataFrame:
    """One row per object key: its current landing, unit and number of landings."""
    latest = landings.groupBy("object_key").agg(
        F.max(F.struct("landed_at", "landing_id")).alias("_latest"),
        F.count(F.lit(1)).alias("landings"),
    )
    return latest.select(
        "object_key",
        F.col("_latest.landing_id").alias("landing_id"),
        F.col("_latest.landed_at").alias("landed_at"),
        key_location(F.col("object_key")).alias("location_id"),
        key_date(F.col("object_key")).alias("business_date"),
        "landings",
    )


def bronze_units(landings: DataFrame) -> DataFrame:
    """Distinct units (location_id, business_date) present in Bronze, from object keys."""
    keys = landings.select("object_key").distinct()
    return keys.select(
        key_location(F.col("object_key")).alias("location_id"),
        key_date(F.col("object_key")).alias("business_date"),
    ).distinct()


# Object key of a document file: the last four path parts of <prefix>/location=<id>/<yyyy>/<yyyymmdd>.json
_FILE_KEY = r"([^/]+/location=[^/]+/[0-9]{4}/[0-9]{8}\.json)$"


def read_document_files(spark, root: str) -> DataFrame:
    """Bronze documents stored one JSON file per unit under `root`, in the
    <prefix>/location=<id>/<yyyy>/<yyyymmdd>.json layout, as landing rows.

    Files are listed recursively, so the location=<id> folders are not taken for partition
    columns (which would clash with the document's own `location` field). The landing time
    is the file's modification time; the landing id is a hash of path and time.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .load(root)
    )
    return files.select(
        F.xxhash64("path", "modificationTime").alias("landing_id"),
        F.regexp_extract("path", _FILE_KEY, 1).alias("object_key"),
        F.col("modificationTime").alias("landed_at"),
        F.decode("content", "UTF-8").alias("body"),
    )
