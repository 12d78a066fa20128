"""From current Bronze documents to validated, deduplicated, converted Silver rows.

All per-document work is keyed by landing_id. After the body join on landing_id, rows of
one document share a task, so the windows and groupings below, partitioned by landing_id,
need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from stratus.functions.parsing import parse_utc_time, to_double
from stratus.functions.units import observation_columns
from stratus.schema import NULL_RATIO_LIMIT, OBSERVATION_COLUMNS, RANGE_CHECKS, RAW_VARIABLES, VARIABLES
from stratus.sources.bronze import hourly, parse_documents

def document_checks(docs: DataFrame) -> DataFrame:
    """Parses current documents and adds the structural reject reason (null when sound).

    Reasons, first applying wins: unparseable body, empty or absent hourly, no time array,
    an hourly array whose length differs from the time array's.
    """
    parsed = parse_documents(docs)
    h = hourly(F.col("doc"))
    time_len = F.size(h["time"])
    unequal = F.exists(F.map_values(h), lambda a: F.coalesce(F.size(a), F.lit(-1)) != time_len)
    reason = (
        F.when(F.col("is_corrupt"), F.lit("unparseable"))
        .when(h.isNull() | (F.size(h) == 0), F.lit("empty"))
        .when(h["time"].isNull(), F.lit("no_time"))
        .when(unequal, F.lit("unequal_lengths"))
    )
    return parsed.withColumn("structural_reason", reason)


def flatten(docs: DataFrame) -> DataFrame:
    """One row per position of hourly.time of parsed documents (`doc` column).

    Each expected variable is read at the same position as double (numbers or numeric
    text); absent or shorter arrays give null. Extra variables are ignored. The per-position
    structs are built inside the document's row, so each output row carries only its own
    values, never the whole document.
    """
    h = hourly(F.col("doc"))
    readable = docs.where(~F.col("is_corrupt") & h["time"].isNotNull())
    positions = F.transform(
        h["time"],
        lambda t, i: F.struct(
            i.alias("pos"),
            t.alias("time_text"),
            *[to_double(F.get(h[v], i)).alias(v) for v in RAW_VARIABLES],
        ),
    )
    return readable.select(
        "landing_id",
        "object_key",
        F.col("doc")["location"]["id"].alias("location_id"),
        F.map_contains_key(h, F.lit("temperature_2m")).alias("has_temperature"),
        F.explode(positions).alias("_p"),
    ).select(
        "landing_id",
        "object_key",
        F.col("_p.pos").cast("int").alias("pos"),
        "location_id",
        "_p.time_text",
        *[F.col(f"_p.{v}").alias(v) for v in RAW_VARIABLES],
        "has_temperature",
    )


def with_timestamp(rows: DataFrame) -> DataFrame:
    return rows.withColumn("timestamp", parse_utc_time(F.col("time_text")))


def _doc_order() -> Window:
    """A document's rows by parsed time (null first), then position."""
    return Window.partitionBy("landing_id").orderBy(F.col("timestamp").asc_nulls_first(), "pos")


def flag_first(rows: DataFrame) -> DataFrame:
    """Adds `kept`: true for the smallest position of each parsed time of a document (null
    times form one group). One ordered window per document: a row is kept when the row
    before it in (time, position) order has another time."""
    w = _doc_order()
    prev_pos = F.lag("pos").over(w)
    prev_ts = F.lag("timestamp").over(w)
    kept = F.col("pos").isNotNull() & (prev_pos.isNull() | ~prev_ts.eqNullSafe(F.col("timestamp")))
    return rows.withColumn("kept", kept)


def keep_first(rows: DataFrame) -> DataFrame:
    """Keeps the smallest position per document and parsed time; null times form one group."""
    return flag_first(rows).where(F.col("kept")).drop("kept")


def temperature_gate(kept: DataFrame) -> DataFrame:
    """Per document: kept rows, rows with missing temperature and whether the gate passes.

    A document without a temperature_2m key counts every row as missing. Exactly half
    missing passes.
    """
    missing = F.col("temperature_2m").isNull() | ~F.col("has_temperature")
    return kept.groupBy("landing_id", "object_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing).alias("null_temps"),
    ).select(
        "landing_id",
        "object_key",
        "rows",
        "null_temps",
        (F.col("null_temps") / F.col("rows")).alias("null_ratio"),
        ((F.col("null_temps") / F.col("rows")) <= NULL_RATIO_LIMIT).alias("passed"),
    )


def range_violations(kept: DataFrame) -> DataFrame:
    """Per document and checked variable: readings outside the inclusive valid range."""
    aggs = [
        F.count_if((F.col(v) < lo) | (F.col(v) > hi)).alias(v) for v, (lo, hi) in RANGE_CHECKS.items()
    ]
    per_doc = kept.groupBy("landing_id", "object_key").agg(*aggs)
    structs = [F.struct(F.lit(v).alias("variable"), F.col(v).alias("violations")) for v in RANGE_CHECKS]
    return per_doc.select("object_key", F.inline(F.array(*structs))).where(F.col("violations") > 0)


def extra_variables(docs: DataFrame) -> DataFrame:
    """Per parsed document with non-empty hourly: unexpected variables ('extra') and expected
    variables it lacks ('missing')."""
    h = hourly(F.col("doc"))
    expected = F.array(*[F.lit(v) for v in RAW_VARIABLES])
    keys = F.map_keys(h)
    sound = docs.where(~F.col("is_corrupt") & h.isNotNull() & (F.size(h) > 0))
    extra = F.filter(keys, lambda k: (k != F.lit("time")) & ~F.array_contains(expected, k))
    missing = F.array_except(expected, keys)
    return sound.select(
        "object_key",
        F.explode(
            F.array_union(
                F.transform(extra, lambda v: F.struct(v.alias("variable"), F.lit("extra").alias("kind"))),
                F.transform(missing, lambda v: F.struct(v.alias("variable"), F.lit("missing").alias("kind"))),
            )
        ).alias("_v"),
    ).select("object_key", "_v.variable", "_v.kind")


def judged(docs: DataFrame, variables: dict[str, tuple[str, ...]] = VARIABLES) -> DataFrame:
    """Judges current documents (landing_id, object_key, location_id, business_date, body).

    One pass: each document is parsed once and checked for structure; sound documents are
    flattened, others keep one placeholder row. Windows partitioned by landing_id then mark
    the first position per parsed time and evaluate the temperature gate on kept rows, so
    the whole judgement runs in the document's task. Every row carries the document's
    `reason` (null when accepted), `kept`, and `doc_first` (one row per document).
    """
    checked = document_checks(docs)
    h = hourly(F.col("doc"))
    positions = F.when(
        F.col("structural_reason").isNull(),
        F.transform(
            h["time"],
            lambda t, i: F.struct(
                i.alias("pos"), t.alias("time_text"), *[to_double(F.get(h[v], i)).alias(v) for v in variables]
            ),
        ),
    )
    rows = checked.select(
        "landing_id",
        "object_key",
        "location_id",
        "business_date",
        "structural_reason",
        F.coalesce(F.map_contains_key(h, F.lit("temperature_2m")), F.lit(False)).alias("has_temperature"),
        F.explode_outer(positions).alias("_p"),
    ).select(
        "landing_id", "object_key", "location_id", "business_date", "structural_reason", "has_temperature",
        F.col("_p.pos").cast("int").alias("pos"), "_p.time_text", *[F.col(f"_p.{v}").alias(v) for v in variables],
    )
    flagged = flag_first(with_timestamp(rows))
    doc = Window.partitionBy("landing_id")
    kept_rows = F.sum(F.col("kept").cast("int")).over(doc)
    missing = F.col("kept") & (F.col("temperature_2m").isNull() | ~F.col("has_temperature"))
    missing_rows = F.sum(missing.cast("int")).over(doc)
    gate_failed = F.when(
        kept_rows == 0, ~F.col("has_temperature")
    ).otherwise(missing_rows / kept_rows > NULL_RATIO_LIMIT)
    reason = F.coalesce(F.col("structural_reason"), F.when(gate_failed, F.lit("temperature_nulls")))
    return flagged.withColumns({
        "reason": reason,
        "doc_first": F.row_number().over(_doc_order()) == 1,
    })


def silver_rows(accepted: DataFrame, variables: dict[str, tuple[str, ...]] = VARIABLES) -> DataFrame:
    """Converted Silver rows: unit from the object key, timestamp, then the measures of the variable table."""
    raw = {v: F.col(v) for v in variables}
    return accepted.select(
        "location_id", "business_date", "timestamp", *observation_columns(raw, variables)
    )


def prepare_rows(docs: DataFrame, variables: dict[str, tuple[str, ...]] = VARIABLES) -> DataFrame:
    """Silver rows of every accepted document among `docs` (current documents with body).

    `variables` may list more than the standard table, to carry a newly collected variable.
    """
    return silver_rows(accepted_rows(judged(docs, variables)), variables)


def accepted_rows(judgement: DataFrame) -> DataFrame:
    """Kept rows of accepted documents."""
    return judgement.where(F.col("kept") & F.col("reason").isNull())


def count_outcomes(judgement: DataFrame) -> tuple[DataFrame, Observation]:
    """`judgement` with counters that fill while it is written: units and rows prepared, units rejected."""
    counted = Observation()
    accepted = F.col("reason").isNull()
    return judgement.observe(
        counted,
        F.count_if(F.col("doc_first") & accepted & F.col("kept")).alias("units_prepared"),
        F.count_if(F.col("kept") & accepted).alias("rows_prepared"),
        F.count_if(F.col("doc_first") & ~accepted).alias("units_rejected"),
    ), counted


def rejects(docs: DataFrame) -> DataFrame:
    """Rejected documents among `docs` with the first applying reason."""
    return rejected_documents(judged(docs)).select("object_key", "location_id", "business_date", "reason")


def rejected_documents(judgement: DataFrame) -> DataFrame:
    """One row per rejected document of a judgement."""
    return judgement.where(F.col("doc_first") & F.col("reason").isNotNull())


SILVER_ROW_COLUMNS: list[str] = ["location_id", "business_date", *OBSERVATION_COLUMNS[1:]]

