from pyspark.sql import functions as F
import pytest

from reelcast.functions.distributions import kolmogorov_p
from reelcast.operators.drift import ks_from_histograms
from reelcast.operators.experiments import ab_verdict
from reelcast.operators.interactions import ratings_from_interactions
from reelcast.operators.serving import model_version_labels


def test_kolmogorov_tail_at_small_and_large_arguments(spark):
    rows = spark.createDataFrame([(0.001,), (0.3,), (0.8276,), (1.0,), (1.3581,)], "t double")
    found = [r.p for r in rows.orderBy("t").select(kolmogorov_p(F.col("t")).alias("p")).collect()]
    assert found == pytest.approx([1.0, 0.99999, 0.5, 0.27, 0.05], abs=2e-4)


def test_drift_needs_rows_on_both_sides(spark):
    some = spark.createDataFrame([(1, 5), (4, 5)], "value int, n long")
    assert ks_from_histograms(some, some.limit(0)).collect() == []
    assert ks_from_histograms(some.limit(0), some).collect() == []
    row = ks_from_histograms(some, some).first()
    assert (row.statistic, row.p_value, row.drift) == (0.0, 1.0, False)


def test_the_nearest_model_folder_names_the_version(spark):
    rows = spark.createDataFrame([("/m/recsys-A/x/recsys-B/model.pkl", "unknown")], "model_path string, model_version string")
    cards = spark.createDataFrame([("recsys-B",)], "model_version string")
    row = model_version_labels(rows, cards).first()
    assert (row.version_label, row.known_card) == ("recsys-B", True)


def test_verdict_follows_the_sign_of_z_when_rounded_rates_agree(spark):
    one = lambda row, schema: spark.createDataFrame([row], schema)
    ctr = spark.createDataFrame([("A", 5.0), ("B", 5.0)], "arm string, ctr double")
    precision = spark.createDataFrame([("A", 0.1), ("B", 0.1)], "arm string, mean_precision double")
    row = ab_verdict(ctr, one((0.00002, 4.3), "p_value double, z double"), precision, one((True,), "pass boolean"),
                     one((True,), "present boolean"), one((0.5,), "p_value double")).first()
    assert row.decision == "B"


def test_ratings_out_of_range_are_dropped(spark):
    minutes = spark.createDataFrame([("u", "a", 90), ("u", "b", 90)], "user_id string, movie_id string, watch_minutes long")
    latest = spark.createDataFrame([("u", "a", 7)], "user_id string, movie_id string, rating int")
    movies = spark.createDataFrame([("a", 100), ("b", 100)], "movie_id string, runtime int")
    found = ratings_from_interactions(minutes, latest, movies, min_interactions=1).collect()
    assert [r.movie_id for r in found] == ["b"]


def test_equal_times_prefer_the_record_without_a_commit(spark):
    from reelcast.operators.serving import one_per_request
    rows = [("r", "v", commit, "u") for commit in ("", None, "a")]  # made-up records of one request
    table = spark.createDataFrame(rows, "request_id string, model_version string, pipeline_git_commit string, user_id string")
    found = one_per_request(table.selectExpr("timestamp_ntz'2026-01-05 00:00:00' as ts", "*"))
    assert [r.pipeline_git_commit for r in found.collect()] == [None]
