"""Whole jobs on the small tables: layers against reference SQL, streams equal
batch, models keep their laws."""

import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from reelcast.plans import experiments, experiments_sql, layers, modeling, stream_events, stream_events_sql, streams


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name,job", [
    (stream_events_sql, "SILVER_INTERACTIONS_SQL", layers.silver),
    (stream_events_sql, "GOLD_INTERACTIONS_SQL", layers.gold),
    (stream_events_sql, "MOVIE_DIMENSION_SQL", layers.movie_dimension),
    (stream_events_sql, "SILVER_REPORT_SQL", layers.silver_report),
    (stream_events_sql, "ALSO_WATCHED_SQL", layers.also_watched),
    (stream_events_sql, "SMART_FILTER_SQL", layers.smart_filter),
    (stream_events_sql, "SPARSE_FILTER_SEQUENTIAL_SQL", layers.sparse_filter_sequential),
    (experiments_sql, "CTR_BY_ARM_SQL", experiments.ctr_by_arm),
    (experiments_sql, "ONLINE_PRECISION_AT_K_SQL", experiments.online_precision_at_k),
    (experiments_sql, "WTR_BY_ARM_SQL", experiments.wtr_by_arm),
    (experiments_sql, "ASSIGNMENT_AUDIT_SQL", experiments.assignment_audit),
    (experiments_sql, "VALIDATE_REQUESTS_SQL", experiments.validate_requests),
    (experiments_sql, "LATENCY_SUMMARY_SQL", experiments.latency_summary),
])
def test_layers_against_reference_sql(spark, data_root, scale, module, name, job):
    d = f"{data_root}/{scale}"
    assert_same(job(spark, d), duck(d), getattr(module, name))


def test_stream_ingest_equals_batch_across_restart(spark, data_root):
    d = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = streams.ingest_log_stream(spark, d, out_dir=out)
    again = streams.ingest_log_stream(spark, d, out_dir=out)
    batch = stream_events.parse_log_lines(spark, d)
    assert first.count() == again.count() == batch.count()
    assert again.drop("event_date").exceptAll(batch).count() == 0
    assert batch.exceptAll(again.drop("event_date")).count() == 0


def test_live_counters_equal_batch_stats(spark, data_root):
    d = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    live = streams.live_arm_counters(spark, d, out_dir=out)
    batch = experiments.arm_request_stats(spark, d)
    cols = ["model", "total", "successful", "failed"]
    assert sorted(live.select(*cols).collect()) == sorted(batch.select(*cols).collect())


def test_stand_in_predictions_are_bounded(spark, data_root):
    d = f"{data_root}/sf0.001"
    preds = modeling.hybrid_predict_ratings(spark, d)
    assert preds.where((F.col("prediction") < 1) | (F.col("prediction") > 5)).count() == 0


def test_hybrid_lists_exclude_seen(spark, data_root):
    d = f"{data_root}/sf0.001"
    lists = modeling.hybrid_top_n(spark, d)
    train = modeling.split_rows(spark, d).where(F.col("split") == "train")
    assert lists.join(train, ["user_id", "movie_id"], "left_semi").count() == 0
    assert lists.groupBy("user_id").agg(F.max("rank").alias("k"), F.count("*").alias("n")) \
        .where(F.col("k") != F.col("n")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job", [
    ("VALIDATE_USER_DOCS_SQL", layers.validate_user_docs),
    ("USER_DIMENSION_SQL", layers.user_dimension),
    ("COMMON_ISSUES_SQL", layers.common_issues),
    ("TEMPORAL_SPLIT_SQL", modeling.temporal_split),
    ("INDEX_MAPPINGS_SQL", modeling.index_mappings),
    ("GLOBAL_BIAS_STATS_SQL", modeling.global_bias_stats),
    ("POPULAR_MOVIES_SQL", modeling.popular_movies),
    ("SVD_PREDICT_RATINGS_SQL", modeling.svd_predict_ratings),
    ("SVD_TOP_N_SQL", modeling.svd_top_n),
    ("COLD_START_LISTS_SQL", modeling.cold_start_lists),
    ("CONTENT_SCORES_SQL", modeling.content_scores),
    ("HYBRID_PREDICT_RATINGS_SQL", modeling.hybrid_predict_ratings),
    ("HYBRID_TOP_N_SQL", modeling.hybrid_top_n),
    ("GENRE_PROFILES_SQL", modeling.genre_profiles),
    ("TASTE_PROFILES_SQL", modeling.taste_profiles),
    ("RESIDUAL_MATRIX_SQL", modeling.residual_matrix),
    ("METADATA_POPULAR_COLD_START_SQL", modeling.metadata_popular_cold_start),
    ("POPULAR_FALLBACK_SQL", modeling.popular_fallback),
])
def test_models_against_reference_sql(spark, data_root, scale, name, job):
    from reelcast.plans import layers_sql
    d = f"{data_root}/{scale}"
    assert_same(job(spark, d), duck(d), getattr(layers_sql, name))
