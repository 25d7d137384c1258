"""Experiment and serving jobs: A/B statistics, tracker watch-through,
prediction-log summaries, lineage, request validation and availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.operators import experiments as ex
from reelcast.operators import serving as sv
from reelcast.session import work_path
from reelcast.sources.sinks import write_version
from reelcast.plans.stream_events import watch_summary
from reelcast.sources.tables import read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def arm_request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.arm_request_stats(_t(spark, data_dir, "ab_log"))


def assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.assignment_audit(_t(spark, data_dir, "ab_log"))


def telemetry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.telemetry_audit(_t(spark, data_dir, "ab_log"))


def latency_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.latency_t_test(_t(spark, data_dir, "ab_log"))


def ctr_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.ctr_by_arm(spark, _t(spark, data_dir, "ab_log"), _t(spark, data_dir, "responses"))


def ctr_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.ctr_z_test(ctr_by_arm(spark, data_dir))


def online_precision_at_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ex.online_precision_at_k(spark, _t(spark, data_dir, "ab_log"),
                                    _t(spark, data_dir, "responses"), k)


def online_ndcg_at_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ex.online_ndcg_at_k(spark, _t(spark, data_dir, "ab_log"), _t(spark, data_dir, "responses"), k)


def precision_t_test(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ex.precision_t_test(_t(spark, data_dir, "ab_log"), _t(spark, data_dir, "responses"), k)


def ab_verdict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole A/B analysis in one row; the report is written as JSON."""
    ctr = ctr_by_arm(spark, data_dir)
    verdict = ex.ab_verdict(ctr, ex.ctr_z_test(ctr), online_precision_at_k(spark, data_dir),
                            assignment_audit(spark, data_dir), telemetry_audit(spark, data_dir),
                            latency_t_test(spark, data_dir))
    path = write_version(verdict, out_dir or work_path(spark, "reports", "ab_analysis"), fmt="json")
    return spark.read.schema(verdict.schema).json(path)


def wtr_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.wtr_by_arm(spark, _t(spark, data_dir, "impressions"), _t(spark, data_dir, "viewings"))


def wtr_by_arm_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.wtr_by_arm_daily(_t(spark, data_dir, "impressions"), _t(spark, data_dir, "viewings"))


def wtr_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.wtr_comparison(wtr_by_arm(spark, data_dir))


def list_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sv.list_diversity(_t(spark, data_dir, "served_lists"))


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sv.latency_summary(_t(spark, data_dir, "served_lists"))


def served_list_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return sv.served_list_text(_t(spark, data_dir, "served_lists"))


def prediction_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return sv.prediction_lineage(_t(spark, data_dir, "served_lists"), _t(spark, data_dir, "model_cards"))


def availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return sv.availability(_t(spark, data_dir, "health_probes"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return sv.validate_requests(_t(spark, data_dir, "rec_requests"))


def experiment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.experiment_events(_t(spark, data_dir, "impressions"), _t(spark, data_dir, "responses"),
                                _t(spark, data_dir, "viewings"))


def feedback_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.feedback_by_arm(spark, _t(spark, data_dir, "ab_log"))


def model_version_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sv.model_version_outcomes(_t(spark, data_dir, "served_lists"), watch_summary(spark, data_dir), _t(spark, data_dir, "model_cards"))
