"""Dated URL lists against a brute-force lookup."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from stratus.llm.url_lists import host_of, judge_captures


def test_hosts(spark):
    urls = {
        "http://Blog.Example.com:80/x?y=//z": "blog.example.com",
        "https://user:pw@a.b./": "a.b",
        "//c.d": "c.d",
        "mailto:x@y": "",
        "": "",
        None: "",
        "http://[::1]:8080/": "[::1]",
    }
    docs = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host_of(F.col("url")).alias("h"))
    assert {r.url: r.h for r in docs.collect()} == urls


def test_equals_brute_force(spark):
    """Made-up list changes and captures around them, with ties, repeats and nulls."""
    rng = random.Random(9)
    names = ["example.com", "a.example.com", "b.a.example.com", "com", "other.org"]
    start = datetime(2023, 1, 1)
    when = lambda: start + timedelta(days=rng.randint(0, 400))
    entries = [(rng.choice(names), rng.choice(["block", "allow", "unlist"]), when()) for _ in range(60)]
    entries += entries[:5] + [(None, "block", start), ("com", None, start), ("com", "block", None), ("com", "odd", start)]
    captures = [(i, f"http://{rng.choice(names)}/p{i}", when(), "x") for i in range(400)]
    captures += [(900, None, start, "x"), (901, "http://com/", None, "x"), (901, "http://com/", None, "x")]
    out = judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, Verdict string"),
        spark.createDataFrame(entries, "name string, verdict string, listed_at timestamp"),
    ).collect()
    assert len(out) == len(captures)
    rank = {"block": 0, "allow": 1, "unlist": 2}
    for r in out:
        expected = None
        if r.url and r.fetched_at:
            labels = r.url.split("/")[2].split(".")
            for k in range(len(labels)):
                past = [(t, -rank[v], v) for n, v, t in entries if n == ".".join(labels[k:]) and v in rank and t and t <= r.fetched_at]
                if past and max(past)[2] != "unlist":
                    expected = max(past)[2]
                    break
        assert r.verdict == expected, r


def test_domains_far_above_the_host(spark):
    """Made-up hosts of many labels under listed domains; the nearest listed name decides."""
    day = datetime(2024, 5, 5)
    urls = {
        "http://a.b.c.d.example.com/": ("block", "example.com"),
        "http://a.b.c.d.e.f.g.h.example.com/": ("block", "example.com"),
        "http://x.a.b.c.d.e.f.other.org/": ("allow", "f.other.org"),
        "http://a.b.c.d.notexample.com/": (None, None),
    }
    entries = [("example.com", "block", day), ("other.org", "block", day), ("f.other.org", "allow", day)]
    out = judge_captures(
        spark.createDataFrame([(u, day + timedelta(days=40)) for u in urls], "url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "name string, verdict string, listed_at timestamp"),
    )
    assert {r.url: (r.verdict, r.listed_name) for r in out.collect()} == urls
