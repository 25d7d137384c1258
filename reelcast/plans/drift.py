"""Drift jobs over silver interactions: baselines, KS and PSI tests, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.operators import drift as dr
from reelcast.plans.layers import silver
from reelcast.session import work_path
from reelcast.sources.sinks import write_version


def rating_baseline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Baseline rating statistics; saved for later drift checks."""
    table = dr.rating_baseline(silver(spark, data_dir))
    path = write_version(table, out_dir or work_path(spark, "baseline", "ratings"))
    return spark.read.parquet(path)


def activity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.activity_baseline(silver(spark, data_dir))


def rating_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.rating_drift_ks(silver(spark, data_dir))


def activity_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.activity_drift_ks(silver(spark, data_dir))


def rating_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.rating_psi(silver(spark, data_dir))


def popularity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.popularity_drift(silver(spark, data_dir))


def drift_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drift report as JSON plus dated metric rows for monitoring."""
    report = dr.drift_report(silver(spark, data_dir))
    root = out_dir or work_path(spark, "reports", "drift")
    path = write_version(report, f"{root}/report", fmt="json")
    published = spark.read.schema(report.schema).json(path)
    as_of = F.date_sub(F.lit(dr.RECENT_WINDOW[1]).cast("date"), 1)
    metrics = published.select(
        as_of.alias("date"), "test",
        F.explode(F.array(
            F.struct(F.lit("statistic").alias("metric"), F.col("statistic").alias("value")),
            F.struct(F.lit("level_code").alias("metric"), F.col("level_code").cast("double").alias("value")),
            F.struct(F.lit("mean_shift_pct").alias("metric"), F.col("mean_shift_pct").alias("value")),
        )).alias("m")).select("date", "test", "m.metric", "m.value")
    write_version(metrics, f"{root}/metrics")
    return published


def drift_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.drift_metrics_daily(silver(spark, data_dir))
