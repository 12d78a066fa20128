"""The daily chain writes its tables stage by stage, stops at a failed gate and resumes."""

from __future__ import annotations

from stratus.plans import chain
from tests.folders import  run, utc


def report(table):
    return {r.stage: (r.present, r.rows, r.passed) for r in table.collect()}


def test_chain_on_given_tables(spark, small):
    got = {r.stage: r for r in chain.daily_run_chain(spark, small).collect()}
    assert list(got) == ["collect", "prepare", "publish"]
    assert all(got[b].passed <= got[a].passed for a, b in (("collect", "prepare"), ("prepare", "publish")))
