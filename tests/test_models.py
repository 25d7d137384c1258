"""Fitted models on planted low-rank ratings (generated by the test)."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcast.operators import features, models
from reelcast.plans.model_selection import backtest


@pytest.fixture(scope="module")
def planted(spark):
    rnd = np.random.default_rng(7)
    users, items, rank = 60, 40, 3
    p = rnd.normal(scale=0.9, size=(users, rank))
    q = rnd.normal(scale=0.9, size=(items, rank))
    rows = []
    for u in range(users):
        for i in range(items):
            if rnd.random() < 0.6:
                r = int(np.clip(np.rint(3 + p[u] @ q[i] + rnd.normal(scale=0.2)), 1, 5))
                rows.append((f"u{u}", f"m{i}", r, bool(rnd.random() < 0.2)))
    df = spark.createDataFrame(rows, "user_id string, movie_id string, rating int, held_out boolean")
    stamp = F.timestamp_seconds(F.lit(1_767_225_600) + F.xxhash64("user_id", "movie_id") % 86_400)
    train = df.where(~F.col("held_out")).drop("held_out").withColumn("timestamp", stamp.cast("timestamp_ntz"))
    test = df.where(F.col("held_out")).drop("held_out")
    movies = spark.createDataFrame([], "movie_id string, genres array<string>, vote_average double, popularity double")
    return train, test, movies


def test_hybrid_beats_biases_on_low_rank_data(spark, planted):
    train, test, movies = planted
    cfg = models.HybridConfig(n_factors=3, rounds=2, als_reg=0.05, als_iterations=10, content_weight=0.0)
    model, hist = models.train_hybrid(spark, train, movies, cfg)
    preds = models.predict_ratings(model, test, with_content=True)
    assert preds.where((F.col("prediction") < 1) | (F.col("prediction") > 5)).count() == 0
    known = preds.join(model.users.select("user_id"), "user_id", "left_semi") \
        .join(model.items.select("movie_id"), "movie_id", "left_semi")
    stats = features.global_bias_stats(train)
    mu = train.agg(F.avg("rating")).first()[0]
    bu = stats.where("kind = 'user'").select(F.col("id").alias("user_id"), F.col("bias").alias("bu"))
    bi = stats.where("kind = 'movie'").select(F.col("id").alias("movie_id"), F.col("bias").alias("bi"))
    base = known.join(bu, "user_id").join(bi, "movie_id").withColumn(
        "b", F.least(F.greatest(F.lit(mu) + F.col("bu") + F.col("bi"), F.lit(1.0)), F.lit(5.0)))
    r = base.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("model"),
                 F.sqrt(F.avg(F.pow(F.col("b") - F.col("rating"), 2))).alias("bias")).first()
    assert r["model"] < r["bias"]
    h = hist.collect()
    assert [x["round"] for x in h] == [1, 2] and all(x["val_rmse"] >= 0 for x in h)


def test_factors_matter_at_default_settings(spark, planted):
    train, test, movies = planted
    model, _ = models.train_hybrid(spark, train, movies)
    rmse = lambda m: models.predict_ratings(m, test, with_content=True).agg(
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2)))).first()[0]
    without = replace(model, users=model.users.withColumn("factors", F.transform("factors", lambda x: x * 0)))
    assert rmse(model) < 0.9 * rmse(without)
    info = models.model_info(model).first()
    whole = train.agg(F.count_distinct("user_id"), F.count_distinct("movie_id")).first()
    assert (info.n_users, info.n_items) == tuple(whole)
    assert model.users.count() == whole[0]
    assert model.seen.count() == train.count()


def test_unknown_pairs_predict_the_mean(spark, planted):
    train, _, movies = planted
    model = models.stand_in_model(spark, train, movies)
    pairs = spark.createDataFrame([("nobody", "m1", 3), ("u1", "no-movie", 3)], "user_id string, movie_id string, rating int")
    mu = train.agg(F.avg("rating")).first()[0]
    got = [r["prediction"] for r in models.predict_ratings(model, pairs, with_content=True).collect()]
    assert got == pytest.approx([mu, mu])


def test_svd_reconstructs_the_residual_matrix(spark, planted):
    train, _, _ = planted
    model, values = models.train_svd(spark, train, n_factors=100)
    maps = features.index_mappings(train)
    resid = features.residual_matrix(features.rating_matrix(train, maps), maps, features.global_bias_stats(train))
    n_u = maps.where("kind = 'user'").count()
    n_i = maps.where("kind = 'movie'").count()
    dense = np.zeros((n_u, n_i))
    for r in resid.collect():
        dense[r["user_idx"], r["item_idx"]] = r["residual"]
    expected = np.linalg.svd(dense, compute_uv=False)[: min(n_u, n_i) - 1]
    got = [r["singular_value"] for r in values.orderBy("component").collect()]
    assert got == pytest.approx(list(expected), rel=1e-6, abs=1e-6)


def test_tuning_picks_factors_only_where_they_help(spark, planted):
    train, test, movies = planted
    cfg = models.HybridConfig(rounds=1, content_weight=0.0)
    tried, model = models.tune_hybrid(train, movies, ((0, 1.0), (3, 0.05)), cfg)
    assert [t[:2] for t in tried] == [(3, 0.05), (0, 1.0)] and tried[0][2] < tried[1][2]
    assert model.param("n_factors") == 3 and model.users.count() == 60
    flat = train.withColumn("rating", F.lit(3))
    tied, _ = models.tune_hybrid(flat, movies, ((0, 0.1), (0, 1.0)), cfg)
    assert [t[:2] for t in tied] == [(0, 1.0), (0, 0.1)]


def test_backtest_sees_only_the_past(spark, planted):
    train, _, movies = planted
    start = datetime(2026, 2, 2)
    week = F.abs(F.xxhash64("user_id", "movie_id")) % 3  # two weeks of history before each test week
    rows = train.withColumn("timestamp", (F.lit(start) + F.make_dt_interval(days=(week - 1) * 7)).cast("timestamp_ntz"))
    cfg = models.HybridConfig(n_factors=3, als_reg=0.1, rounds=1, content_weight=0.0)
    found = backtest(rows, movies, start, cfg).orderBy("cutoff").collect()
    sizes = {r.w: r.n for r in rows.groupBy(week.alias("w")).agg(F.count("*").alias("n")).collect()}
    assert [(str(r.cutoff), r.n_train, r.n_test) for r in found] == [
        ("2026-02-02", sizes[0], sizes[1]), ("2026-02-09", sizes[0] + sizes[1], sizes[2])]
    assert sum(r.n_test * r.rmse**2 for r in found) < sum(r.n_test * r.baseline_rmse**2 for r in found)


def test_decomposition_reads_kept_rows(spark, planted, monkeypatch):
    from pyspark.mllib.linalg import distributed

    kept = []

    class Watched(distributed.IndexedRowMatrix):
        def __init__(self, rows, *args, **kwargs):
            kept.append(getattr(rows, "is_cached", None))
            super().__init__(rows, *args, **kwargs)

    monkeypatch.setattr(distributed, "IndexedRowMatrix", Watched)
    _, values = models.train_svd(spark, planted[0], 5)
    assert kept[0] is True and values.count() == 5
