"""Corpus operators run in a session that names no folder for checkpoints."""

from __future__ import annotations

import subprocess
import sys

PROGRAM = """
import sys
from stratus.config import build_session
from stratus.llm import queries
spark = build_session("local[4]", **{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4"})
for query in (queries.quality_verdicts, queries.near_copies, queries.shard_places, queries.page_texts, queries.vector_clusters):
    assert query(spark, sys.argv[1]).count() > 0
"""


def test_operators_make_their_own_work_folder(small):
    done = subprocess.run([sys.executable, "-c", PROGRAM, small], capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
