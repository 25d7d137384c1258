"""Operators on hand-made tables whose results can be worked out on paper; all rows are made up for the tests."""

from datetime import datetime
from math import log

import pytest
from pyspark.sql import functions as F

from reelcast.operators import documents, drift, experiments, features, serving

OLD, NEW = datetime(2026, 1, 6), datetime(2026, 2, 3)


def test_movie_documents_by_rule(spark):
    docs = {
        "good": '{"id": "good", "title": "T", "genres": ["War"], "year": 1999, "rating": 7, "director": "D", "runtime": 100}',
        "bad": '{"id": "other", "title": "", "genres": 3, "year": 1700, "rating": 11, "director": "D", "runtime": 0}',
        "odd": '{"id": "odd", "title": "T", "genres": [], "year": 2040, "rating": "5", "runtime": 601}',
        "none": "not json",
    }
    table = spark.createDataFrame([(k, OLD, d) for k, d in docs.items()], "movie_id string, fetched_at timestamp_ntz, doc string")
    records = documents.validate_movie_docs(table)
    found = {r.entity_id: (r.is_valid, sorted(r.errors), sorted(r.warnings)) for r in records.collect()}
    assert found == {
        "good": (True, [], []),
        "bad": (False, sorted(["missing title", "invalid year", "invalid rating", "invalid runtime", "invalid genres", "id mismatch"]), []),
        "odd": (True, [], sorted(["missing director", "future year", "long runtime", "empty genres"])),
        "none": (False, ["no document"], []),
    }
    summary = documents.quality_summary(records).first()
    assert tuple(summary) == ("movie", 4, 2, 2, 0.5, 7, 4)


def test_cache_refresh_fetches_only_missing_movies(spark):
    schema = "movie_id string, fetched_at timestamp_ntz, doc string"
    cache = spark.createDataFrame([("a", OLD, "{}")], schema)
    source = spark.createDataFrame([("a", NEW, "{}"), ("b", NEW, '{"id": "b", "title": "B"}'), ("unseen", NEW, "{}")], schema)
    seen = spark.createDataFrame([("a",), ("b",), ("b",), ("not found",)], "movie_id string")
    assert [(r.movie_id, r.is_valid) for r in serving.refresh_movie_cache(cache, seen, source).collect()] == [("b", True)]


@pytest.fixture(scope="module")
def ratings(spark):
    """Baseline: two users rate two movies 2 and 4; recent: one user rates one new movie 5 four times."""
    rows = [(u, m, r, OLD) for u in "xy" for m, r in (("a", 2), ("b", 4))] + [("x", "c", 5, NEW)] * 4
    return spark.createDataFrame(rows, "user_id string, movie_id string, rating int, timestamp timestamp_ntz")


def test_activity_baseline(ratings):
    found = {r.entity: r for r in drift.activity_baseline(ratings).collect()}
    assert (found["user"]["mean"], found["user"]["median"], found["user"]["std"]) == (2.0, 2.0, 0.0)
    assert found["movie"]["top_movies"] == ["a:2", "b:2"]


def test_drift_report(ratings):
    found = {r.test: r for r in drift.drift_report(ratings).collect()}
    assert set(found) == {"rating", "user_activity", "popularity"}
    assert found["rating"].statistic == 1.0 and found["rating"].mean_shift_pct == pytest.approx(200 / 3)
    assert found["user_activity"].mean_shift_pct == pytest.approx(100.0)
    assert all(r.sample_ratio == 1.0 and r.any_drift == any(x.drift for x in found.values()) for r in found.values())


def test_daily_drift_metrics(ratings):
    found = {(str(r.date), r.metric): r.value for r in drift.drift_metrics_daily(ratings).collect()}
    assert found[("2026-02-03", "ks_statistic")] == 1.0 and found[("2026-02-03", "n_recent")] == 4.0
    assert {day for day, _ in found} == {"2026-02-03"}


def test_popularity_levels(spark, ratings):
    same = ratings.where(F.col("timestamp") < F.lit(NEW)).withColumn("timestamp", F.lit(NEW).cast("timestamp_ntz"))
    row = drift.popularity_drift(ratings.where(F.col("timestamp") < F.lit(NEW)).union(same)).first()
    assert (row.psi, row.level, row.drift) == (pytest.approx(0.0), "no_drift", False)
    levels = spark.createDataFrame([(0.0999,), (0.1,), (0.2,)], "psi double").select(drift.psi_level(F.col("psi")))
    assert [r[0] for r in levels.collect()] == ["no_drift", "moderate_drift", "significant_drift"]


@pytest.mark.parametrize("a,b,expected", [
    (4.0, 7.0, (3.0, 75.0, "B", True)), (5.0, 4.0, (-1.0, -20.0, "A", False)), (0.0, 0.0, (0.0, 0.0, "tie", False))])
def test_watch_through_comparison(spark, a, b, expected):
    row = experiments.wtr_comparison(spark.createDataFrame([("A", a), ("B", b), ("all", 9.0)], "model string, wtr double")).first()
    assert tuple(row) == (a, b, *expected)


def test_experiment_and_impression_records(spark):
    served = spark.createDataFrame(
        [(OLD, "1", "A", 20, [f"m{k}" for k in range(12)], 10.126, None), (OLD, "2", "B", 20, None, 5.0, "timeout")],
        "ts timestamp_ntz, user_id string, arm string, n int, items array<string>, latency_ms double, error string")
    log_rows = serving.experiment_records(served)
    found = {r.user_id: r for r in log_rows.collect()}
    assert (found["1"].n_returned, len(found["1"].recommendations), found["1"].response_time_ms, found["1"].success) == (12, 10, 10.13, True)
    assert (found["2"].n_returned, found["2"].recommendations, found["2"].success) == (0, [], False)
    shown = serving.impression_records(log_rows).orderBy("position").collect()
    assert [(r.position, r.movie_id) for r in shown] == [(k + 1, f"m{k}") for k in range(10)]
    assert len({r.session_id for r in shown}) == 1


def test_event_logs_align_by_column_name(spark):
    left, right = spark.createDataFrame([("u", 1)], "user_id string, position int"), spark.createDataFrame([("m", "v")], "movie_id string, user_id string")
    rows = experiments.experiment_events(left, right, left.limit(0)).collect()
    assert {(r.user_id, r.position, r.movie_id) for r in rows} == {("u", 1, None), ("v", None, "m")}


@pytest.fixture(scope="module")
def movies(spark):
    return spark.createDataFrame(
        [("a", ["War", "Drama"], 3.0, 8.0, 10.0, 100.0, 7.0, 5.0), ("b", ["Drama"], 1.0, 6.0, 30.0, 80.0, 7.0, 1.0)],
        "movie_id string, genres array<string>, popularity double, vote_average double, vote_count double, runtime double, revenue double, budget double")


def test_content_features_and_aligned_vectors(spark, movies):
    found = features.content_features(spark.createDataFrame([("a",), ("b",), ("z",)], "movie_id string"), movies)
    rows = {r.movie_id: r for r in found.collect()}
    assert rows["a"].vocab == ["Drama", "War"]
    assert {k: r.genre_vector for k, r in rows.items()} == {"a": [1, 1], "b": [1, 0], "z": [0, 0]}
    assert (rows["z"].genres, rows["z"].popularity) == ([], 0.0)
    users = spark.createDataFrame([("u",), ("new",)], "user_id string")
    profiles = spark.createDataFrame([("u", "War", 0.75)], "user_id string, genre string, weight double")
    taste = spark.createDataFrame([("u", 7.0, 2.0)], "user_id string, avg_quality double, avg_popularity double")
    vectors = {(r.kind, r.id): (r.genre_vector, r.quality, r.popularity) for r in features.aligned_vectors(users, found, profiles, taste).collect()}
    assert vectors[("user", "u")] == ([0.0, 0.75], 7.0, 2.0) and vectors[("user", "new")] == ([0.0, 0.0], 5.0, 1.0)
    assert vectors[("movie", "a")] == ([1.0, 1.0], 8.0, 3.0)


def test_neural_features_are_standardised(spark, movies):
    ratings = spark.createDataFrame([("u2", "b", 3), ("u1", "a", 5)], "user_id string, movie_id string, rating int")
    gold = ratings.join(movies.drop("revenue", "budget"), "movie_id")
    table, encoders, scaling = features.neural_features(gold, movies)
    rows = {r.rating: r for r in table.collect()}
    assert (rows[5].scaled_runtime, rows[3].scaled_runtime, rows[5].scaled_revenue) == (1.0, -1.0, 0.0)
    codes = {(r.kind, r.id): r.code for r in encoders.collect()}
    assert codes[("user", "u2")] - codes[("user", "u1")] == 1 and codes[("movie", "b")] - codes[("movie", "a")] == 1
    assert {r.feature: (r["mean"], r["std"]) for r in scaling.collect()}["runtime"] == (90.0, 10.0)


def test_population_stability_index(spark):
    """Nine tenths against one half in the lower of two bins."""
    base = spark.createDataFrame([(1, 9), (5, 1)], "value int, n long")
    recent = spark.createDataFrame([(1, 5), (5, 5)], "value int, n long")
    row = drift.psi_bins(base, recent, 2).agg(F.first("psi").alias("psi")).first()
    assert row.psi == pytest.approx(0.4 * log(0.9 / 0.5) + 0.4 * log(0.5 / 0.1), rel=1e-2)
