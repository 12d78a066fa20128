"""Judge every page capture by the URL list entries that were in force when it was fetched.

List entries are dated changes: a host or domain becomes blocked, allowed or unlisted. They turn
into intervals that end at the next change of the same name. A capture meets the intervals of its
host and of the domains above it, and the most specific one that holds at the fetch time decides.

Intervals are cut at month borders. Every month of a host with captures gathers the intervals of
all names above it once, and captures are joined to that on (host, month). So a host with a third
of all captures spreads over months, and a long history is not scanned for every capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.columns import pack, pick, unpack

VERDICTS = ("block", "allow", "unlist")


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without user, port or final dot; empty if there is none."""
    authority = F.regexp_extract(F.coalesce(url, F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#\\]*)", 1)
    return F.lower(F.regexp_extract(authority, r"^(?:.*@)?(\[[^\]]*\]|[^:]*?)\.?(?::\d*)?$", 1))


def intervals(entries: DataFrame, horizon: Column) -> DataFrame:
    """(name, month, verdict, since, until): when each verdict holds, cut at month borders.

    `entries` has name, verdict and listed_at. Of changes at the same moment, block wins over
    allow and allow over unlist. Entries without a name, time or known verdict are ignored. The
    last verdict of a name is listed up to the month of `horizon`.
    """
    strength = F.array_position(F.array(*map(F.lit, reversed(VERDICTS))), F.col("verdict"))
    known = pick(entries, name="name", verdict="verdict", listed_at="listed_at").where(F.col("verdict").isin(*VERDICTS))
    changes = (
        known.where("name IS NOT NULL AND listed_at IS NOT NULL")
        .groupBy(F.lower(F.trim("name")).alias("name"), F.col("listed_at").alias("since"))
        .agg(F.max_by("verdict", strength).alias("verdict"))
    )
    until = F.lead("since").over(Window.partitionBy("name").orderBy("since"))
    held = changes.withColumn("until", until).where("verdict <> 'unlist'")
    last = F.coalesce("until", F.greatest("since", horizon))
    months = F.sequence(F.date_trunc("month", "since"), F.date_trunc("month", last), F.expr("INTERVAL 1 MONTH"))
    return held.select("name", F.explode(months).alias("month"), "verdict", "since", "until")


def intervals_above(hosts: DataFrame, spans: DataFrame) -> DataFrame:
    """(host, month, spans): the intervals of the host and of every domain above it, most specific first.

    `hosts` has distinct pairs of host and month. No name has more labels than the longest listed
    one, so a host of very many labels is not written out in full for each of them.
    """
    n_labels = lambda name: F.size(F.split(name, r"\."))
    longest = spans.agg(F.max(n_labels("name"))).first()[0] or 0
    above = hosts.where(F.lit(longest > 0)).withColumn("depth", F.explode(F.sequence(F.lit(1), F.least(n_labels("host"), F.lit(longest)))))
    above = above.withColumn("name", F.expr("substring_index(host, '.', -depth)"))
    found = above.join(spans, ["name", "month"])
    span = F.struct((-F.col("depth")).alias("order"), "name", "since", "until", "verdict")
    return found.groupBy("host", "month").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """`captures` with `host`, `verdict`, `listed_name` and `listed_since`.

    The verdict is that of the most specific name in force at the fetch time, or null if none is.
    A capture without a URL or fetch time gets no verdict. An entry holds from its own moment on,
    up to but not including the next change. Input columns named like the results are replaced.
    """
    judged = pack(captures, url=url, fetched_at=fetched_at)
    spans = intervals(entries, F.lit(judged.agg(F.max("fetched_at").cast("string")).first()[0]).cast("timestamp"))
    judged = judged.withColumn("host", host_of(F.col("url"))).withColumn("month", F.date_trunc("month", "fetched_at"))
    hosts = judged.where("host <> '' AND month IS NOT NULL").select("host", "month").distinct()
    holds = lambda s: (s.since <= F.col("fetched_at")) & (s.until.isNull() | (F.col("fetched_at") < s.until))
    hit = F.get(F.filter("spans", holds), F.lit(0))
    result = (
        judged.join(intervals_above(hosts, spans), ["host", "month"], "left")
        .withColumn("hit", hit)
        .select("url", "fetched_at", "rest", "host", "hit.verdict", F.col("hit.name").alias("listed_name"), F.col("hit.since").alias("listed_since"))
    )
    return unpack(result, captures, ("host", "verdict", "listed_name", "listed_since"), url=url, fetched_at=fetched_at)
