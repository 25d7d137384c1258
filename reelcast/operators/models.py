"""Factor models as tables: stand-in, truncated-SVD and hybrid (ALS) fits.

A model is a handful of DataFrames: per-user and per-movie bias and factor
vectors, a one-row parameter table (algorithm, mu, sizes, weights), the
content profiles and the users' seen movies. Saving writes each as Parquet;
loading reads them back, so a loaded model predicts exactly as before.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.operators import features as fe
from reelcast.operators.common import attach_scalars
from reelcast.operators.factors import fit_products
from reelcast.operators.ranking import dense_index, random_split
from reelcast.operators.scoring import clip, dot, pair_content_scores
from reelcast.session import cut_lineage

TABLES = ("params", "users", "items", "genre_profiles", "taste", "item_content", "seen", "popular")


@dataclass
class FactorModel:
    params: DataFrame            # one row: algorithm, mu, n_factors, content_weight, ...
    users: DataFrame             # user_id, bias, factors
    items: DataFrame             # movie_id, bias, factors
    genre_profiles: DataFrame    # user_id, genre, weight, rank
    taste: DataFrame             # user_id, avg_quality, avg_popularity
    item_content: DataFrame      # movie_id, genres, vote_average, popularity
    seen: DataFrame              # user_id, movie_id, rating
    popular: DataFrame           # rank, movie_id, n, mean_rating, score
    extras: dict = field(default_factory=dict)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}

    def save(self, path: str) -> None:
        for name, df in self.tables().items():
            df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        return cls(**{name: spark.read.parquet(f"{path.rstrip('/')}/{name}") for name in TABLES})

    def param(self, name: str):
        return self.params.select(name).first()[0]


def content_inputs(train: DataFrame, movies: DataFrame):
    """Genre and taste profiles from training rows, and movie content columns."""
    gold_like = train.join(movies.select("movie_id", "genres", "vote_average", "popularity"), "movie_id", "left")
    return (fe.genre_profiles(gold_like), fe.taste_profiles(gold_like),
            movies.select("movie_id", "genres", "vote_average", "popularity"))


def stand_in_model(spark: SparkSession, train: DataFrame, movies: DataFrame | None,
                   content_weight: float = 0.25) -> FactorModel:
    """Biased factor model with unshrunk biases and fixed hash-derived factors."""
    stats = fe.global_bias_stats(train)
    users = stats.where(F.col("kind") == "user").select(
        F.col("id").alias("user_id"), "bias", fe.stand_in_factors(F.col("id")).alias("factors"))
    items = stats.where(F.col("kind") == "movie").select(
        F.col("id").alias("movie_id"), "bias", fe.stand_in_factors(F.col("id")).alias("factors"))
    mu = train.agg(F.avg("rating").alias("mu"))
    params = mu.select(F.lit("stand_in").alias("algorithm"), "mu", F.lit(4).alias("n_factors"),
                       F.lit(float(content_weight)).alias("content_weight"))
    if movies is None:
        movies = spark.createDataFrame([], "movie_id string, genres array<string>, vote_average double, popularity double")
    profiles, taste, content = content_inputs(train, movies)
    return FactorModel(params, users, items, profiles, taste, content,
                       train.select("user_id", "movie_id", "rating"), fe.popular_movies(train))


def predict_ratings(model: FactorModel, pairs: DataFrame, with_content: bool) -> DataFrame:
    """Predicted rating per (user_id, movie_id) row of ``pairs``."""
    from reelcast.operators.scoring import predict_pairs
    if with_content:
        scored = pair_content_scores(pairs, model.genre_profiles, model.taste, model.item_content)
        return predict_pairs(scored, model.users, model.items, model.params, "content").drop("content")
    return predict_pairs(pairs, model.users, model.items, model.params)


# ---------------------------------------------------------------- truncated SVD

def train_svd(spark: SparkSession, train: DataFrame, n_factors: int = 100) -> tuple[FactorModel, DataFrame]:
    """Truncated SVD of the zero-filled residual matrix r - mu - b_u - b_i.

    k = min(n_factors, min(users, movies) - 1). User factors are U S and item
    factors V, so their products give the best rank-k approximation.
    Returns the model and the singular values (component, singular_value).
    """
    from pyspark.mllib.linalg import Vectors
    from pyspark.mllib.linalg.distributed import IndexedRow, IndexedRowMatrix

    mappings = fe.index_mappings(train)
    stats = fe.global_bias_stats(train)
    matrix = fe.rating_matrix(train, mappings)
    resid = cut_lineage(fe.residual_matrix(matrix, mappings, stats))
    counts = mappings.groupBy("kind").count().collect()
    n_users = next((r["count"] for r in counts if r["kind"] == "user"), 0)
    n_items = next((r["count"] for r in counts if r["kind"] == "movie"), 0)
    k = max(0, min(n_factors, min(n_users, n_items) - 1))
    mu = train.agg(F.avg("rating")).first()[0]
    user_ids = mappings.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    item_ids = mappings.where(F.col("kind") == "movie").select(F.col("id").alias("movie_id"), F.col("idx").alias("item_idx"))
    ub = stats.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), "bias")
    ib = stats.where(F.col("kind") == "movie").select(F.col("id").alias("movie_id"), "bias")
    if k <= 0:
        sv = spark.createDataFrame([], "component int, singular_value double")
        u_f = ub.select("user_id", "bias", F.array().cast("array<double>").alias("factors"))
        i_f = ib.select("movie_id", "bias", F.array().cast("array<double>").alias("factors"))
    else:
        # One sparse row per user: bounded by the catalogue size.
        rows = resid.groupBy("user_idx").agg(F.collect_list(F.struct("item_idx", "residual")).alias("cells"))
        width = n_items

        def to_row(r):
            cells = sorted((c["item_idx"], c["residual"]) for c in r["cells"])
            return IndexedRow(r["user_idx"], Vectors.sparse(width, [c[0] for c in cells], [c[1] for c in cells]))

        # The decomposition passes over the rows hundreds of times, so they are kept as vectors.
        kept = rows.rdd.map(to_row).toDF().persist()
        svd = IndexedRowMatrix(kept, numRows=n_users, numCols=n_items).computeSVD(k, computeU=True)
        s = [float(x) for x in svd.s.toArray()]
        sv = spark.createDataFrame([(i + 1, v) for i, v in enumerate(s)], "component int, singular_value double")
        us = svd.U.rows.map(lambda r: (int(r.index), [float(a) * b for a, b in zip(r.vector.toArray(), s)]))
        u_fac = cut_lineage(spark.createDataFrame(us, "user_idx long, factors array<double>"))
        kept.unpersist()
        v = svd.V.toArray()  # items x k, bounded by the catalogue
        i_fac = spark.createDataFrame([(int(i), [float(x) for x in v[i]]) for i in range(v.shape[0])],
                                      "item_idx long, factors array<double>")
        u_f = user_ids.join(u_fac, "user_idx").join(ub, "user_id").select("user_id", "bias", "factors")
        i_f = item_ids.join(i_fac, "item_idx").join(ib, "movie_id").select("movie_id", "bias", "factors")
    params = spark.createDataFrame([("svd", float(mu), int(k), 0.0)],
                                   "algorithm string, mu double, n_factors int, content_weight double")
    empty_profiles = spark.createDataFrame([], "user_id string, genre string, weight double, rank int")
    empty_taste = spark.createDataFrame([], "user_id string, avg_quality double, avg_popularity double")
    empty_content = spark.createDataFrame([], "movie_id string, genres array<string>, vote_average double, popularity double")
    model = FactorModel(params, u_f, i_f, empty_profiles, empty_taste, empty_content,
                        train.select("user_id", "movie_id", "rating"), fe.popular_movies(train))
    return model, sv


# ---------------------------------------------------------------- hybrid (ALS)

@dataclass
class HybridConfig:
    n_factors: int = 100
    regularization: float = 0.005   # L2 weight on the biases
    als_reg: float | None = None    # ALS regParam (scaled by counts); None: the best of als_reg_choices on the validation rows
    als_reg_choices: tuple[float, ...] = (0.05, 0.2, 1.0)
    content_weight: float = 0.25
    rounds: int = 2
    als_iterations: int = 5
    validation_size: float = 0.2
    seed: int = 42

    def as_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "HybridConfig":
        return cls(**json.loads(text))


def _fitting_rows(rows: DataFrame, mu: float, content_weight: float) -> DataFrame:
    """Rating rows with what is left to explain, and the parts explained so far.

    Rows with ``split`` 'test' are only scored, the biases and factors are fitted on the others.
    """
    # The factor fit needs integer ids; any dense numbering will do, so no sort is needed
    uidx = dense_index(rows.select("user_id").distinct(), "user_id", None, "uidx")
    iidx = dense_index(rows.select("movie_id").distinct(), "movie_id", None, "iidx")
    return cut_lineage(rows.join(uidx, "user_id").join(iidx, "movie_id").select(
        "user_id", "movie_id", "uidx", "iidx", "rating", (F.col("split") == "test").alias("held_out"),
        (F.col("rating") - F.lit(mu) - content_weight * F.col("content")).alias("target"),
        F.lit(0.0).alias("bu"), F.lit(0.0).alias("bi"), F.lit(0.0).alias("interaction")))


def _update_biases(rows: DataFrame, weight: float) -> DataFrame:
    """Movie biases, then user biases, refitted on what the other parts leave. Rows without fitted ones get null."""
    for key, own, other in (("movie_id", "bi", "bu"), ("user_id", "bu", "bi")):
        left = F.when(~F.col("held_out"), F.col("target") - F.col(other) - F.col("interaction"))
        bias = rows.groupBy(key).agg((F.sum(left) / (F.count_if(~F.col("held_out")) + weight)).alias(own))
        rows = rows.drop(own).join(bias, key)
    return cut_lineage(rows)


def _fit_factors(rows: DataFrame, cfg: HybridConfig, penalty: float) -> tuple[DataFrame, DataFrame | None]:
    """Rows with the ``interaction`` of factors fitted on what the biases leave, see ``fit_products``, and the movies' factors.

    Rows whose user or movie was not fitted are left out.
    """
    if cfg.n_factors == 0:
        return rows.where("bu is not null and bi is not null"), None
    left = F.when(~F.col("held_out"), F.col("target") - F.col("bu") - F.col("bi"))
    return fit_products(rows.drop("interaction", "factors").withColumn("left", left), cfg.n_factors, cfg.als_iterations, penalty, cfg.seed)


def _model_tables(rows: DataFrame, item_factors: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """User and movie tables (id, bias, factors) of fitted rows. A model without factors has empty arrays."""
    if item_factors is None:
        return tuple(cut_lineage(rows.select(key, F.col(bias).alias("bias"), F.array().cast("array<double>").alias("factors")).distinct())
                     for key, bias in (("user_id", "bu"), ("movie_id", "bi")))
    known = rows.where("not held_out").select("movie_id", F.col("iidx").alias("id"), F.col("bi").alias("bias")).distinct()
    return (cut_lineage(rows.where("factors is not null").select("user_id", F.col("bu").alias("bias"), "factors")),
            cut_lineage(known.join(item_factors, "id").select("movie_id", "bias", "factors")))


def _with_model(rows: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Rows whose user and movie are in the model, with ``biases`` and ``interaction``."""
    return (rows.drop("interaction").join(users.withColumnsRenamed({"bias": "_bu", "factors": "_p"}), "user_id")
            .join(items.withColumnsRenamed({"bias": "_bi", "factors": "_q"}), "movie_id")
            .select("*", (F.col("_bu") + F.col("_bi")).alias("biases"), dot(F.col("_p"), F.col("_q")).alias("interaction"))
            .drop("_bu", "_bi", "_p", "_q"))


def validation_rows(train: DataFrame, content: tuple[DataFrame, ...], cfg: HybridConfig) -> DataFrame:
    """Training rows with their content score; a seeded random part has ``split`` 'test', for validation."""
    split = random_split(train.select("user_id", "movie_id", "rating"), cfg.validation_size, cfg.seed)
    return cut_lineage(pair_content_scores(split, *content).withColumn("rating", F.col("rating").cast("double")))


def fit_model(train: DataFrame, scored: DataFrame, content: tuple[DataFrame, ...], cfg: HybridConfig) -> FactorModel:
    """The hybrid model fitted on all rows of ``scored`` (user, movie, rating, content score).

    ``cfg.als_reg`` is the factors' penalty; without factors only biases are fitted.
    """
    mu = scored.agg(F.avg("rating")).first()[0]
    rows = _fitting_rows(scored.withColumn("split", F.lit("train")), mu, cfg.content_weight)
    for _ in range(cfg.rounds):
        rows, item_factors = _fit_factors(_update_biases(rows, cfg.regularization), cfg, cfg.als_reg)
    users, items = _model_tables(rows, item_factors)
    params = train.sparkSession.createDataFrame(
        [("hybrid", float(mu), int(cfg.n_factors), float(cfg.content_weight), cfg.as_json())],
        "algorithm string, mu double, n_factors int, content_weight double, config string")
    seen = scored.select("user_id", "movie_id", F.col("rating").cast("int").alias("rating"))
    return FactorModel(params, users, items, *content, seen, fe.popular_movies(train))


# Sizes and factor penalties tried by default: biases and content alone, then a few factors held back more or less.
TUNED_SETTINGS = ((0, 1.0), (8, 0.2), (8, 1.0))


def tune_hybrid(train: DataFrame, movies: DataFrame, settings: tuple[tuple[int, float], ...] = TUNED_SETTINGS,
                config: HybridConfig | None = None) -> tuple[list[tuple[int, float, float | None]], FactorModel]:
    """Fit each setting (factors, penalty) without the validation rows, then the best one on all rows.

    Returns the settings with their validation error, the best first, and the
    refitted model. Equal errors go to fewer factors, then to the larger penalty.
    Content scores and the split are prepared once for all fits.
    """
    cfg = config or HybridConfig()
    content = content_inputs(train, movies)
    scored = validation_rows(train, content, cfg)
    fitting, held_out = (scored.where(F.col("split") == part) for part in ("train", "test"))
    tried = []
    for factors, penalty in settings:
        model = fit_model(train, fitting, content, replace(cfg, n_factors=factors, als_reg=penalty))
        mu, weight = model.params.select("mu", "content_weight").first()
        error = clip(F.lit(mu) + F.col("biases") + F.col("interaction") + weight * F.col("content")) - F.col("rating")
        tried.append((factors, penalty, _with_model(held_out, model.users, model.items).agg(F.sqrt(F.avg(error * error))).first()[0]))
    tried.sort(key=lambda t: (float("inf") if t[2] is None else t[2], t[0], -t[1]))
    factors, penalty, _ = tried[0]
    return tried, fit_model(train, scored, content, replace(cfg, n_factors=factors, als_reg=penalty))


def bias_model(train: DataFrame) -> FactorModel:
    """Global mean and unshrunk biases alone, the yardstick for fitted models."""
    stats = fe.global_bias_stats(train)
    sides = [stats.where(F.col("kind") == kind).select(F.col("id").alias(key), "bias", F.array().cast("array<double>").alias("factors"))
             for kind, key in (("user", "user_id"), ("movie", "movie_id"))]
    params = train.agg(F.avg("rating").alias("mu")).select(
        F.lit("bias").alias("algorithm"), "mu", F.lit(0).alias("n_factors"), F.lit(0.0).alias("content_weight"))
    empty = content_inputs(train.limit(0), train.sparkSession.createDataFrame(
        [], "movie_id string, genres array<string>, vote_average double, popularity double"))
    return FactorModel(params, *sides, *empty, train.select("user_id", "movie_id", "rating"), fe.popular_movies(train))


def train_hybrid(spark: SparkSession, train: DataFrame, movies: DataFrame,
                 config: HybridConfig | None = None) -> tuple[FactorModel, DataFrame]:
    """Biases and latent factors under squared error with L2, plus a fixed
    content offset (content_weight x content score), fitted by alternating
    bias updates with ALS on the remaining residual.

    A first fit leaves out a seeded random part of the training rows
    (``validation_size``), chooses the factors' penalty on it and gives the
    per-round history (round, train_rmse, val_rmse, best_val_rmse), scored on
    rows whose user and movie were fitted. The returned model is then fitted
    with that penalty on all training rows.
    """
    cfg = config or HybridConfig()
    profiles, taste, movie_content = content_inputs(train, movies)
    content = cut_lineage(profiles), cut_lineage(taste), movie_content
    scored = validation_rows(train, content, cfg)
    mu = scored.where(F.col("split") == "train").agg(F.avg("rating")).first()[0]
    rows = _fitting_rows(scored, mu, cfg.content_weight)
    explained = F.col("rating") - F.col("target") + F.col("bu") + F.col("bi") + F.col("interaction")
    error = F.pow(clip(explained) - F.col("rating"), 2)
    choices = cfg.als_reg_choices if cfg.als_reg is None else (cfg.als_reg,)
    history, best = [], None
    for rnd in range(1, cfg.rounds + 1):
        rows = _update_biases(rows, cfg.regularization)
        tried = []
        for penalty in choices:
            fitted, _ = _fit_factors(rows, cfg, penalty)
            rmse = fitted.agg(F.sqrt(F.avg(F.when(~F.col("held_out"), error))).alias("train"),
                              F.sqrt(F.avg(F.when(F.col("held_out"), error))).alias("val")).first()
            tried.append((float("inf") if rmse["val"] is None else rmse["val"], penalty, rmse, fitted))
        _, penalty, rmse, rows = min(tried, key=lambda t: t[:2])
        choices = (penalty,)
        best = min((x for x in (best, rmse["val"]) if x is not None), default=None)
        history.append((rnd, rmse["train"], rmse["val"], best))

    model = fit_model(train, scored, content, replace(cfg, als_reg=choices[0]))
    hist = spark.createDataFrame(history, "round int, train_rmse double, val_rmse double, best_val_rmse double")
    return model, hist


def model_info(model: FactorModel) -> DataFrame:
    """Algorithm, parameters, sizes and an integrity flag for a model."""
    counts = model.seen.agg(F.count_distinct("user_id").alias("n_users"),
                            F.count_distinct("movie_id").alias("n_items"))
    prof = (model.genre_profiles.select("user_id").unionByName(
        model.taste.where("avg_quality is not null or avg_popularity is not null").select("user_id"))
            .agg(F.count_distinct("user_id").alias("n_profiles")))
    row = attach_scalars(attach_scalars(model.params.select("algorithm", "n_factors", "content_weight"),
                                        counts), prof)
    return row.select("algorithm", F.col("n_factors").cast("int"), F.col("content_weight").cast("double"),
                      "n_users", "n_items", "n_profiles",
                      ((F.col("n_users") > 0) & (F.col("n_items") > 0)).alias("valid"))
