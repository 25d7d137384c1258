"""Watch-through jobs: how many recommended movies were then watched through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.functions.arms import in_user_sample
from reelcast.operators import watch_through as wt
from reelcast.plans.stream_events import impressions, watches
from reelcast.session import work_path
from reelcast.sources.sinks import MICRO_FORMAT, write_version


def watch_through_by_arm(spark: SparkSession, data_dir: str, min_minutes: int = 20,
                         window_days: int = 7) -> DataFrame:
    """Share of impressions watched >= 20 minutes within 7 days, per arm and all."""
    return wt.watch_through_by_arm(spark, impressions(spark, data_dir), watches(spark, data_dir),
                                   min_minutes, window_days)


def watch_through_attribution(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              write_csv: bool = True) -> DataFrame:
    """Per-impression attribution rows, exported as CSV with a header."""
    rows = wt.attribution_rows(impressions(spark, data_dir), watches(spark, data_dir))
    if not write_csv:
        return rows
    target = out_dir or work_path(spark, "watch_through_attribution")
    path = write_version(rows, target, fmt="csv", header="true", timestampNTZFormat=MICRO_FORMAT)
    # Serve the returned frame from the exported file so the work runs once.
    return (spark.read.schema(rows.schema).option("header", "true")
            .option("timestampNTZFormat", MICRO_FORMAT).csv(path).select(*rows.columns))


def watch_through_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = wt.attribution_rows(impressions(spark, data_dir), watches(spark, data_dir))
    return wt.watch_through_insights(rows)


def weekly_watch_through(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Rate per Thursday week; with ``as_of``, only the last complete week."""
    return wt.weekly_watch_through(impressions(spark, data_dir), watches(spark, data_dir),
                                   as_of=as_of)


def sampled_watch_through(spark: SparkSession, data_dir: str, fraction: float = 0.3) -> DataFrame:
    """Watch-through on a stable MD5 sample of users, keeping all their minutes."""
    imps = impressions(spark, data_dir).where(in_user_sample(F.col("user_id"), fraction))
    wat = watches(spark, data_dir).where(in_user_sample(F.col("user_id"), fraction))
    return wt.watch_through_by_arm(spark, imps, wat)
