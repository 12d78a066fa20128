"""Filling hours that the stored history misses with what the weather archive answers for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.numeric import utc_date
from stratus.operators import payload
from stratus.operators.quality import hourly_gaps
from stratus.operators.runs import object_key
from stratus.schema import SILVER_PREFIX, SILVER_SCHEMA
from stratus.sources.archive import MAX_ATTEMPTS
from stratus.sources.bronze import is_corrupt

UNIT = ["location_id", "business_date"]
HOLE = [*UNIT, "first_hour", "last_hour"]


def holes(state: DataFrame, catalog: DataFrame) -> DataFrame:
    """Missing hours of catalog locations: the part of each gap that lies on one UTC date, as its first and last hour."""
    gaps = hourly_gaps(state).join(catalog.select("location_id"), "location_id", "left_semi")
    days = F.sequence(utc_date(F.col("gap_start")), utc_date(F.col("gap_end")))
    start = F.col("business_date").cast("timestamp")
    return gaps.withColumn("business_date", F.explode(days)).select(
        *UNIT,
        F.greatest("gap_start", start).alias("first_hour"),
        F.least("gap_end", start + F.expr("INTERVAL 23 HOURS")).alias("last_hour"),
    )


def archive_documents(holes: DataFrame, replies: DataFrame) -> DataFrame:
    """The first good reply for each location and date with a hole, in the form of a raw document.

    A reply is good within the usual number of attempts, if its status is below 400 and its body is one
    whole JSON object. Units whose requests all failed have a null body.
    """
    asked = replies.withColumn("business_date", F.try_to_date("request_date", "yyyy-MM-dd"))
    asked = asked.join(holes.select(*UNIT).distinct(), UNIT, "left_semi")
    good = F.col("attempt").between(1, MAX_ATTEMPTS) & (F.col("status") < 400) & ~is_corrupt(F.col("body"))
    first = asked.groupBy(*UNIT).agg(F.min_by("body", F.when(good, F.struct("attempt", "reply_id"))).alias("_response"))
    key = object_key(SILVER_PREFIX, F.col("location_id"), F.col("business_date"), "json")
    body = F.concat(F.lit('{"response":'), "_response", F.lit("}"))
    return first.select(key.alias("landing_id"), key.alias("object_key"), *UNIT, body.alias("body"))


def missing_rows(holes: DataFrame, judgement: DataFrame) -> DataFrame:
    """Converted rows of accepted documents that lie in a hole of their own date, with that hole."""
    rows = payload.silver_rows(payload.accepted_rows(judgement))
    hour = F.date_trunc("hour", "timestamp")
    return rows.join(holes, UNIT).where(hour.between(F.col("first_hour"), F.col("last_hour")))


def repaired(state: DataFrame, added: DataFrame, load_time) -> DataFrame:
    """The observations as they are, and the added rows with their load time."""
    new = added.select(*SILVER_SCHEMA.fieldNames(), F.lit(load_time).cast("timestamp").alias("ingested_at"))
    return state.unionByName(new)


def as_files(added: DataFrame) -> DataFrame:
    """Added rows as one loadable file per hole.

    The keys sort after those of converted files, so a file that was loaded without these hours
    does not take them away again.
    """
    unit = F.date_format("first_hour", "yyyy/yyyyMMdd'T'HH")
    key = F.concat(F.lit(f"{SILVER_PREFIX}_repair/location="), "location_id", F.lit("/"), unit, F.lit(".parquet"))
    return added.select(key.alias("file_key"), *SILVER_SCHEMA.fieldNames())


def open_holes(holes: DataFrame, added: DataFrame, judgement: DataFrame) -> DataFrame:
    """Holes with hours that got no row, how many, and why.

    `no_request`: the archive was never asked; `no_reply`: no attempt succeeded; otherwise why the
    document was rejected, or `not_in_reply` if it is sound but lacks the hours.
    """
    filled = added.groupBy(*HOLE).agg(F.count_distinct(F.date_trunc("hour", "timestamp")).alias("_filled"))
    judged = judgement.where("doc_first").select(*UNIT, F.lit(True).alias("_asked"), "reason", "answered")
    hours = (F.unix_seconds("last_hour") - F.unix_seconds("first_hour")) / 3600 + 1
    reason = (
        F.when(F.col("_asked").isNull(), "no_request").when(~F.col("answered"), "no_reply").otherwise(F.coalesce("reason", F.lit("not_in_reply")))
    )
    left = (hours - F.coalesce("_filled", F.lit(0))).cast("long")
    return (
        holes.join(filled, HOLE, "left").join(judged, UNIT, "left")
        .select(*HOLE, left.alias("open_hours"), reason.alias("reason")).where("open_hours > 0")
    )
