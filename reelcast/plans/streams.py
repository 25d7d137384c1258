"""Streaming jobs: continuous bronze ingest and live experiment counters.

Both run with an ``availableNow`` trigger by default, which processes what
has arrived and stops (the scheduled-batch mode); with ``available_now=False``
they run continuously on a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.session import run_id, work_path
from reelcast.streaming import counters as ct
from reelcast.streaming import ingest as ig


def ingest_log_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      available_now: bool = True) -> DataFrame:
    """Ingest the log as a stream into bronze; returns the bronze events.

    Re-running with the same ``out_dir`` resumes from its checkpoint and adds
    only lines not yet ingested.
    """
    root = out_dir or work_path(spark, "stream_ingest", run_id())
    lines = ig.file_stream(spark, data_dir, "log_lines")
    queries = ig.start_ingest(lines, f"{root}/bronze", f"{root}/rejects", f"{root}/_checkpoints",
                              available_now=available_now)
    if not available_now:
        return ig.read_bronze(spark, f"{root}/bronze")
    for q in queries:
        q.awaitTermination()
    return ig.read_bronze(spark, f"{root}/bronze")


def live_arm_counters(spark: SparkSession, data_dir: str, since: str | None = None,
                      out_dir: str | None = None, available_now: bool = True) -> DataFrame:
    """Per-arm request counters maintained by a streaming aggregation."""
    root = out_dir or work_path(spark, "arm_counters", run_id())
    log = ig.file_stream(spark, data_dir, "ab_log")
    q = ct.start_counters(log, f"{root}/snapshots", f"{root}/_checkpoint", since=since,
                          available_now=available_now)
    if available_now:
        q.awaitTermination()
    return ct.read_counters(spark, f"{root}/snapshots")
