"""Feature, model, recommendation and evaluation jobs over silver/gold interactions."""

from __future__ import annotations

import hashlib
import json
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.functions.arms import arm_of
from reelcast.operators import drift as dr
from reelcast.operators import features as fe
from reelcast.operators import interactions as ix
from reelcast.operators import models as mo
from reelcast.operators import scoring as sc
from reelcast.operators import serving as sv
from reelcast.operators.common import attach_scalars
from reelcast.operators.ranking import random_split as random_split_op
from reelcast.operators.ranking import temporal_split as temporal_split_op
from reelcast.plans.layers import gold, movies, silver
from reelcast.session import cut_lineage, run_id, work_path
from reelcast.plans.stream_events import log_key
from reelcast.sources.sinks import derived_table, write_version
from reelcast.sources.tables import read_table

K_VALUES = (5, 10, 20)
RELEVANT_RATING = 3.5


# ---------------------------------------------------------------- splits and features

def split_rows(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """Silver rows with the temporal 'train'/'test' label, kept per version of
    the log files so that every model job splits identically."""
    root = work_path(spark, "split_cache", f"{log_key(spark, data_dir)}-{test_size}")

    def build() -> DataFrame:
        rows = silver(spark, data_dir).select("user_id", "movie_id", "rating", "timestamp")
        return temporal_split_op(rows, test_size)

    return derived_table(spark, root, build)


def temporal_split(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    return split_rows(spark, data_dir, test_size)


def random_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    rows = silver(spark, data_dir).select("user_id", "movie_id", "rating")
    return random_split_op(rows, test_size, seed)


def _train_test(spark, data_dir):
    s = split_rows(spark, data_dir)
    return s.where(F.col("split") == "train").drop("split"), s.where(F.col("split") == "test").drop("split")


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _train_test(spark, data_dir)
    latest = train.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("timestamp", "rating")).alias("m"))
    return latest.select("user_id", "movie_id", F.col("m.rating").alias("rating"))


def index_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.index_mappings(silver(spark, data_dir))


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver(spark, data_dir)
    return fe.rating_matrix(s, fe.index_mappings(s))


def global_bias_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.global_bias_stats(silver(spark, data_dir))


def residual_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver(spark, data_dir)
    maps = fe.index_mappings(s)
    return fe.residual_matrix(fe.rating_matrix(s, maps), maps, fe.global_bias_stats(s))


def popular_movies(spark: SparkSession, data_dir: str, n_top: int = 50) -> DataFrame:
    return fe.popular_movies(silver(spark, data_dir), n_top)


def genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.genre_profiles(gold(spark, data_dir))


def taste_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.taste_profiles(gold(spark, data_dir))


def content_features(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = silver(spark, data_dir).select("movie_id").distinct()
    return fe.content_features(ids, movies(spark, data_dir)).drop("vocab")


def neural_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training table; the id encoders and scaling parameters are saved as tables."""
    table, encoders, scaling = fe.neural_features(gold(spark, data_dir), movies(spark, data_dir))
    root = out_dir or work_path(spark, "features", "neural")
    write_version(encoders, f"{root}/encoders")
    write_version(scaling, f"{root}/scaling")
    return table


def aligned_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    s = silver(spark, data_dir)
    g = gold(spark, data_dir)
    feats = fe.content_features(s.select("movie_id").distinct(), movies(spark, data_dir))
    return fe.aligned_vectors(s.select("user_id").distinct(), feats, fe.genre_profiles(g), fe.taste_profiles(g))


def feature_engineering_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Filter gold (users >= 5, then movies >= 3), build and save the matrix,
    mappings, popular list and bias statistics; return the matrix cells."""
    filtered = cut_lineage(ix.sparse_filter_sequential(gold(spark, data_dir), 5, 3))
    maps = cut_lineage(fe.index_mappings(filtered))
    matrix = fe.rating_matrix(filtered, maps)
    root = out_dir or work_path(spark, "features", "offline")
    path = write_version(matrix, f"{root}/rating_matrix")
    write_version(maps.where(F.col("kind") == "user"), f"{root}/user_mappings")
    write_version(maps.where(F.col("kind") == "movie"), f"{root}/movie_mappings")
    write_version(fe.popular_movies(filtered), f"{root}/popular_movies")
    write_version(fe.global_bias_stats(filtered), f"{root}/bias_stats")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- stand-in factor models

def stand_in(spark: SparkSession, data_dir: str):
    train, test = _train_test(spark, data_dir)
    model = mo.stand_in_model(spark, train, movies(spark, data_dir))
    return model, train, test


def svd_predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, test = stand_in(spark, data_dir)
    return mo.predict_ratings(model, test.select("user_id", "movie_id", "rating"), with_content=False)


def hybrid_predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, test = stand_in(spark, data_dir)
    return mo.predict_ratings(model, test.select("user_id", "movie_id", "rating"), with_content=True)


def content_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, test = stand_in(spark, data_dir)
    out = sc.pair_content_scores(test.select("user_id", "movie_id"), model.genre_profiles, model.taste,
                                 model.item_content)
    return out.select("user_id", "movie_id", F.col("content").alias("score"))


def _known_test_users(model: mo.FactorModel, test: DataFrame) -> DataFrame:
    return test.select("user_id").distinct().join(model.users.select("user_id"), "user_id", "left_semi")


def factor_top_n(model: mo.FactorModel, users: DataFrame, n: int = 20) -> DataFrame:
    """Unclipped mu + b_u + b_i + p.q over all model movies, seen movies kept."""
    mu = model.param("mu")
    u = users.join(model.users, "user_id")
    return sc.top_n_all_items(u, model.items, mu, n)


def hybrid_inputs(model: mo.FactorModel, users: DataFrame, movie_table: DataFrame,
                  default_quality: float = 5.0, default_popularity: float = 1.0):
    """User and movie rows for all-item hybrid scoring, genre vectors aligned on
    the candidate movies' vocabulary; each user's seen movies ride along."""
    items = model.items.join(movie_table.select("movie_id", "genres", "vote_average", "popularity"),
                             "movie_id", "left")
    items = items.select("movie_id", "bias", "factors",
                         F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
                         "vote_average", F.coalesce("popularity", F.lit(0.0)).alias("popularity"))
    vocab = fe.genre_vocab(items)
    items = attach_scalars(items, vocab).select(
        "movie_id", "bias", "factors", "vote_average", "popularity",
        F.transform("vocab", lambda g: F.size(F.filter("genres", lambda x: x == g)).cast("double")).alias("genre_vector"))
    # seen movies per user are bounded by the catalogue
    seen = model.seen.groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
    u = (users.join(model.users, "user_id").join(sc.profile_maps(model.genre_profiles), "user_id", "left")
         .join(model.taste, "user_id", "left").join(seen, "user_id", "left"))
    u = attach_scalars(u, vocab).select(
        "user_id", "bias", "factors",
        F.transform("vocab", lambda g: F.coalesce(F.element_at(F.col("profile"), g), F.lit(0.0))).alias("genre_vector"),
        F.coalesce("avg_quality", F.lit(default_quality)).alias("quality"),
        F.coalesce("avg_popularity", F.lit(default_popularity)).alias("user_popularity"),
        F.coalesce("seen", F.array().cast("array<string>")).alias("seen"))
    return u, items


def hybrid_top_n_for(model: mo.FactorModel, users: DataFrame, movie_table: DataFrame, n: int = 20,
                     pop_penalty: float = 0.2) -> DataFrame:
    u, items = hybrid_inputs(model, users, movie_table)
    return sc.top_n_all_items(u, items, model.param("mu"), n, content_weight=model.param("content_weight"),
                              pop_penalty=pop_penalty, use_content=True)


def svd_top_n(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    model, _, test = stand_in(spark, data_dir)
    return factor_top_n(model, _known_test_users(model, test), n)


def hybrid_top_n(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    model, _, test = stand_in(spark, data_dir)
    return hybrid_top_n_for(model, _known_test_users(model, test), movies(spark, data_dir), n)


def cold_start_lists(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    model, train, test = stand_in(spark, data_dir)
    cold = test.select("user_id").distinct().join(train.select("user_id"), "user_id", "left_anti")
    return sc.pool_lists(cold, fe.popular_movies(train), n)


def explain_recommendations(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Each hybrid recommendation with its factor part, content part and shared genres."""
    model, _, test = stand_in(spark, data_dir)
    recs = hybrid_top_n_for(model, _known_test_users(model, test), movies(spark, data_dir), n)
    pairs = sc.pair_content_scores(recs.select("user_id", "movie_id"), model.genre_profiles, model.taste,
                                   model.item_content, default_quality=5.0, default_popularity=1.0)
    u = model.users.select("user_id", F.col("bias").alias("_bu"), F.col("factors").alias("_p"))
    i = model.items.select("movie_id", F.col("bias").alias("_bi"), F.col("factors").alias("_q"))
    prof = sc.profile_maps(model.genre_profiles)
    j = attach_scalars(pairs.join(u, "user_id").join(i, "movie_id").join(prof, "user_id", "left")
                       .join(model.item_content.select("movie_id", "genres"), "movie_id", "left"),
                       model.params.select("mu", "content_weight"))
    cf = F.col("mu") + F.col("_bu") + F.col("_bi") + sc.dot(F.col("_p"), F.col("_q"))
    part = F.col("content_weight") * F.col("content")
    shared = F.array_distinct(F.filter(F.coalesce("genres", F.array().cast("array<string>")),
                                       lambda g: F.coalesce(F.map_contains_key(F.col("profile"), g), F.lit(False))))
    return j.select("user_id", "movie_id", sc.clip(cf + part).alias("predicted"), cf.alias("cf_part"),
                    part.alias("content_part"), shared.alias("shared_genres"))


def _valid_request_users(spark: SparkSession, data_dir: str) -> DataFrame:
    req = sv.validate_requests(read_table(spark, data_dir, "rec_requests"))
    return (req.where(F.col("error_code").isNull() & F.col("user_id").isNotNull())
            .select(F.col("user_id").cast("string").alias("user_id")).distinct())


def popular_fallback(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Popular list for requested users the factor model produced no list for."""
    model, _, test = stand_in(spark, data_dir)
    users = _valid_request_users(spark, data_dir).join(_known_test_users(model, test), "user_id", "left_anti")
    return sc.pool_lists(users, popular_movies(spark, data_dir), n, seeded=False)


def metadata_popular_cold_start(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    train, _ = _train_test(spark, data_dir)
    users = _valid_request_users(spark, data_dir).join(train.select("user_id"), "user_id", "left_anti")
    cands = (train.select("movie_id").distinct().join(movies(spark, data_dir).select("movie_id", "popularity"),
                                                      "movie_id", "left")
             .select("movie_id", F.coalesce("popularity", F.lit(0.0)).alias("popularity")))
    top = cands.orderBy(F.desc("popularity"), F.asc("movie_id")).limit(n)
    packed = top.agg(F.array_sort(F.collect_list(F.struct((-F.col("popularity")).alias("k"), "movie_id",
                                                          "popularity"))).alias("_top"))
    out = attach_scalars(users, packed).select("user_id", F.posexplode("_top").alias("p", "t"))
    return out.select("user_id", (F.col("p") + 1).cast("int").alias("rank"),
                      F.col("t.movie_id").alias("movie_id"), F.col("t.popularity").alias("popularity"))


def route_by_arm(spark: SparkSession, data_dir: str, available: tuple[str, ...] = ("A", "B")) -> DataFrame:
    """Serve each user the lists of their arm's model, or the other one when absent."""
    if not available:
        raise ValueError("no model available to serve")
    model, _, test = stand_in(spark, data_dir)
    users = _known_test_users(model, test)
    served_by = F.when(F.col("arm").isin(*available), F.col("arm")).otherwise(
        F.when(F.col("arm") == "A", F.lit("B")).otherwise(F.lit("A")))
    arms = users.select("user_id", arm_of(F.col("user_id")).alias("arm")).withColumn("served_by", served_by)
    rank = {"A": lambda own: factor_top_n(model, own),
            "B": lambda own: hybrid_top_n_for(model, own, movies(spark, data_dir))}
    lists = [rank[arm](arms.where(F.col("served_by") == arm).select("user_id")).select("user_id", "rank", "movie_id")
             for arm in rank if arm in available]
    return arms.join(reduce(DataFrame.unionByName, lists), "user_id").select(
        "user_id", "arm", "served_by", "rank", "movie_id")


# ---------------------------------------------------------------- evaluation

def rmse_of(predictions: DataFrame) -> DataFrame:
    return predictions.agg(F.count(F.lit(1)).alias("n"),
                           F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse"))


def rmse_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    return rmse_of(svd_predict_ratings(spark, data_dir))


def precision_recall(test: DataFrame, lists: DataFrame, ks=K_VALUES) -> DataFrame:
    """Mean hits/k and hits/|relevant| over users with a relevant test item."""
    relevant = test.where(F.col("rating") >= RELEVANT_RATING).select("user_id", "movie_id").distinct()
    n_rel = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rel"))
    kmax = max(ks)
    listed = lists.where(F.col("rank") <= kmax).select("user_id", "movie_id", "rank")
    hit_rows = listed.join(relevant, ["user_id", "movie_id"], "left_semi")
    first_rank = hit_rows.groupBy("user_id", "movie_id").agg(F.min("rank").alias("r"))
    per_user = n_rel.join(first_rank, "user_id", "left")
    # hits at every k in one aggregation, then one row per (k, user)
    hits = per_user.groupBy("user_id", "n_rel").agg(
        *[F.count_if(F.col("r") <= k).alias(f"h{k}") for k in ks])
    allk = hits.select("user_id", "n_rel", F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(f"h{k}").alias("hits")) for k in ks])).alias("x"))
    allk = allk.select(F.col("x.k").alias("k"), "user_id", (F.col("x.hits") / F.col("x.k")).alias("p"),
                       (F.col("x.hits") / F.col("n_rel")).alias("rc"))
    agg = allk.groupBy("k").agg(F.count(F.lit(1)).alias("users"), F.avg("p").alias("precision"),
                                F.avg("rc").alias("recall"))
    spine = test.sparkSession.createDataFrame([(k,) for k in ks], "k int")
    return spine.join(agg, "k", "left").select(
        F.col("k").cast("int"), F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.coalesce("precision", F.lit(0.0)).alias("precision"), F.coalesce("recall", F.lit(0.0)).alias("recall"))


def precision_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    model, train, test = stand_in(spark, data_dir)
    known = factor_top_n(model, _known_test_users(model, test), max(K_VALUES))
    cold_users = test.select("user_id").distinct().join(train.select("user_id"), "user_id", "left_anti")
    cold = sc.pool_lists(cold_users, fe.popular_movies(train), max(K_VALUES))
    lists = known.select("user_id", "rank", "movie_id").unionByName(cold)
    return precision_recall(test, lists)


def report_rows(rmse: DataFrame, pr: DataFrame, test: DataFrame, train: DataFrame) -> DataFrame:
    """(metric, k, value) rows: rmse, precision and recall per k, sizes."""
    ranking = pr.select(F.explode(F.array(
        F.struct(F.lit("precision").alias("metric"), F.col("k").cast("int").alias("k"),
                 F.col("precision").cast("double").alias("value")),
        F.struct(F.lit("recall").alias("metric"), F.col("k").cast("int").alias("k"),
                 F.col("recall").cast("double").alias("value")))).alias("x")).select("x.*")
    scalars = attach_scalars(attach_scalars(rmse.select("rmse"), test.agg(F.count(F.lit(1)).alias("n_test"))),
                             train.agg(F.count_distinct("user_id").alias("n_users"),
                                       F.count_distinct("movie_id").alias("n_items")))
    singles = scalars.select(F.explode(F.array(
        F.struct(F.lit("rmse").alias("metric"), F.lit(0).alias("k"), F.col("rmse").cast("double").alias("value")),
        *[F.struct(F.lit(m).alias("metric"), F.lit(0).alias("k"), F.col(m).cast("double").alias("value"))
          for m in ("n_test", "n_users", "n_items")])).alias("x")).select("x.*")
    return singles.unionByName(ranking)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    model, train, test = stand_in(spark, data_dir)
    return report_rows(rmse_eval(spark, data_dir), precision_recall_at_k(spark, data_dir), test, train)


def fingerprint(df: DataFrame) -> DataFrame:
    """Order-independent content hash: sum of per-row SHA-256 prefixes, with the row count."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in df.columns]
    h = F.conv(F.substring(F.sha2(F.concat_ws("\u001f", *cols), 256), 1, 15), 16, 10).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("_n"), F.sum(h).alias("_s")).select(
        F.sha2(F.concat_ws(":", F.col("_n").cast("string"), F.col("_s").cast("string")), 256).alias("fingerprint"))


def training_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _train_test(spark, data_dir)
    stats = train.agg(F.count(F.lit(1)).alias("rows"), F.to_date(F.min("timestamp")).alias("first_date"),
                      F.to_date(F.max("timestamp")).alias("last_date"))
    return attach_scalars(stats, fingerprint(train.select("user_id", "movie_id", "rating", "timestamp")))


# ---------------------------------------------------------------- fitted models

def _gold_split(spark, data_dir):
    s = split_rows(spark, data_dir)
    return s.where(F.col("split") == "train").drop("split"), s.where(F.col("split") == "test").drop("split")


def fit_svd(spark: SparkSession, data_dir: str, n_factors: int = 100):
    train, test = _gold_split(spark, data_dir)
    model, values = mo.train_svd(spark, train, n_factors)
    return model, values, train, test


def train_svd(spark: SparkSession, data_dir: str, n_factors: int = 100, out_dir: str | None = None) -> DataFrame:
    """Singular values of the residual matrix; factors and biases saved as model tables."""
    model, values, _, _ = fit_svd(spark, data_dir, n_factors)
    model.save(out_dir or work_path(spark, "models", f"svd-{run_id()}"))
    return values


def fit_hybrid(spark: SparkSession, data_dir: str, config: mo.HybridConfig | None = None):
    train, test = _gold_split(spark, data_dir)
    model, hist = mo.train_hybrid(spark, train, movies(spark, data_dir), config)
    return model, hist, train, test


def train_hybrid(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 config: mo.HybridConfig | None = None) -> DataFrame:
    """Fit the hybrid model, save its tables and predict the held-out ratings."""
    model, _, _, test = fit_hybrid(spark, data_dir, config)
    path = out_dir or work_path(spark, "models", f"hybrid-{run_id()}")
    model.save(path)
    loaded = mo.FactorModel.load(spark, path)
    return mo.predict_ratings(loaded, test.select("user_id", "movie_id", "rating"), with_content=True)


def training_history(spark: SparkSession, data_dir: str, config: mo.HybridConfig | None = None) -> DataFrame:
    _, hist, _, _ = fit_hybrid(spark, data_dir, config)
    return hist


def model_info(spark: SparkSession, data_dir: str, config: mo.HybridConfig | None = None) -> DataFrame:
    model, _, _, _ = fit_hybrid(spark, data_dir, config)
    path = work_path(spark, "models", f"hybrid-{run_id()}")
    model.save(path)
    return mo.model_info(mo.FactorModel.load(spark, path))


def model_round_trip(spark: SparkSession, data_dir: str, config: mo.HybridConfig | None = None) -> DataFrame:
    """Predictions of a fitted model and of its saved-and-loaded copy, per test row."""
    model, _, _, test = fit_hybrid(spark, data_dir, config)
    path = work_path(spark, "models", f"hybrid-{run_id()}")
    model.save(path)
    loaded = mo.FactorModel.load(spark, path)
    pairs = test.select("user_id", "movie_id", "rating")
    before = mo.predict_ratings(model, pairs, True)
    after = mo.predict_ratings(loaded, pairs, True).withColumnRenamed("prediction", "loaded_prediction")
    j = before.join(after.drop("rating"), ["user_id", "movie_id"])
    return j.select("user_id", "movie_id", "rating", "prediction", "loaded_prediction",
                    (F.col("prediction") == F.col("loaded_prediction")).alias("same"))


def batch_recommend(spark: SparkSession, data_dir: str, n: int = 20, model_dir: str | None = None,
                    out_dir: str | None = None, config: mo.HybridConfig | None = None) -> DataFrame:
    """Top-n lists for every valid requested user: hybrid for known users, popular otherwise."""
    if model_dir is None:
        model, _, _, _ = fit_hybrid(spark, data_dir, config)
        model_dir = work_path(spark, "models", f"hybrid-{run_id()}")
        model.save(model_dir)
    model = mo.FactorModel.load(spark, model_dir)
    users = _valid_request_users(spark, data_dir)
    known = users.join(model.users.select("user_id"), "user_id", "left_semi")
    unknown = users.join(model.users.select("user_id"), "user_id", "left_anti")
    recs = hybrid_top_n_for(model, known, movies(spark, data_dir), n)
    pop = popular_movies(spark, data_dir)
    fallback = sc.pool_lists(unknown, pop, n, seeded=False).join(
        pop.select("movie_id", F.col("score")), "movie_id")
    out = (recs.select("user_id", "rank", "movie_id", "score", F.lit("model").alias("source"))
           .unionByName(fallback.select("user_id", "rank", "movie_id", "score", F.lit("popular").alias("source"))))
    path = write_version(out, out_dir or work_path(spark, "recommendations"))
    return spark.read.parquet(path)


def evaluate_model(model: mo.FactorModel, train: DataFrame, test: DataFrame, movie_table: DataFrame,
                   algorithm: str) -> DataFrame:
    hybrid = algorithm == "hybrid"
    preds = mo.predict_ratings(model, test.select("user_id", "movie_id", "rating"), with_content=hybrid)
    users = test.select("user_id").distinct()
    known = users.join(model.users.select("user_id"), "user_id", "left_semi")
    cold = users.join(model.users.select("user_id"), "user_id", "left_anti")
    if hybrid:
        lists = hybrid_top_n_for(model, known, movie_table, max(K_VALUES))
    else:
        lists = factor_top_n(model, known, max(K_VALUES))
    lists = lists.select("user_id", "rank", "movie_id").unionByName(
        sc.pool_lists(cold, model.popular, max(K_VALUES)))
    return report_rows(rmse_of(preds), precision_recall(test, lists), test, train)


def training_run(spark: SparkSession, data_dir: str, model_type: str = "hybrid",
                 baseline_dir: str | None = None, out_dir: str | None = None,
                 config: mo.HybridConfig | None = None) -> DataFrame:
    """Load interactions, check drift against the stored baseline (when one
    exists), split, fit, evaluate, save the model, write a new baseline from
    the training rows and the reports. Returns the evaluation rows."""
    from reelcast.sources.sinks import latest_version
    if model_type not in ("hybrid", "svd"):
        raise ValueError(f"unknown model type {model_type!r}")
    root = out_dir or work_path(spark, "training", run_id())
    baseline_dir = baseline_dir or work_path(spark, "baseline", "ratings")
    interactions = silver(spark, data_dir)
    base_path = latest_version(spark, baseline_dir)
    if base_path is not None:
        base = spark.read.parquet(base_path).select(F.col("rating").alias("value"),
                                                    F.col("value_count").alias("n"))
        drift = dr.ks_from_histograms(base, dr.histogram(interactions, "rating"))
        write_version(drift, f"{root}/drift_report", fmt="json")
    train, test = _gold_split(spark, data_dir)
    movie_table = movies(spark, data_dir)
    if model_type == "hybrid":
        model, _ = mo.train_hybrid(spark, train, movie_table, config)
    else:
        model, _ = mo.train_svd(spark, train)
    model_path = f"{root}/model"
    model.save(model_path)
    loaded = mo.FactorModel.load(spark, model_path)
    report = evaluate_model(loaded, train, test, movie_table, model_type)
    report_path = write_version(report, f"{root}/evaluation_report", fmt="json")
    write_version(dr.rating_baseline(train, window=None), baseline_dir)
    return spark.read.schema(report.schema).json(report_path)


def code_commit() -> str:
    """A 40-hex fingerprint of this package's source code."""
    from reelcast.sources.sinks import code_version
    return code_version()


def retraining_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   config: mo.HybridConfig | None = None) -> DataFrame:
    """Refresh silver, train, verify, and append a model card for a valid model."""
    from reelcast.plans.layers import silver_interactions
    root = out_dir or work_path(spark, "retraining")
    silver_interactions(spark, data_dir, out_dir=f"{root}/silver")
    run = run_id()
    report = training_run(spark, data_dir, "hybrid", out_dir=f"{root}/runs/{run}", config=config)
    model = mo.FactorModel.load(spark, f"{root}/runs/{run}/model")
    info = mo.model_info(model).first()
    if not info["valid"]:
        raise RuntimeError("trained model failed its integrity check; nothing published")
    manifest = training_manifest(spark, data_dir).first()
    metrics = {f"{r['metric']}@{r['k']}" if r["k"] else r["metric"]: r["value"] for r in report.collect()}
    cfg = config or mo.HybridConfig()
    artifact = hashlib.sha256("".join(fingerprint(df).first()[0] for df in model.tables().values())
                              .encode()).hexdigest()
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    cards = read_table(spark, data_dir, "model_cards").select("model_version")
    version = f"recsys-{now.strftime('%Y%m%d')}-{hashlib.sha1(run.encode()).hexdigest()[:6]}"
    while cards.where(F.col("model_version") == version).limit(1).count() > 0:
        version = f"recsys-{now.strftime('%Y%m%d')}-{hashlib.sha1((version + run).encode()).hexdigest()[:6]}"
    card = spark.createDataFrame([(
        version, now, code_commit(),
        json.dumps({"rows": manifest["rows"], "start": str(manifest["first_date"]),
                    "end": str(manifest["last_date"]), "fingerprint": manifest["fingerprint"]}),
        json.dumps(metrics, sort_keys=True), cfg.as_json(), artifact)],
        "model_version string, created_at timestamp_ntz, training_commit string, "
        "training_data_manifest string, metrics_offline string, hyperparams string, artifact_hash string")
    card.write.mode("append").parquet(f"{root}/model_cards")
    return card
