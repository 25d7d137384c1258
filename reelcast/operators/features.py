"""Feature tables: indexes, rating matrix, biases, popularity, profiles, vectors.

Genre vocabularies are small by nature (a few dozen genres), so a vocabulary
is collected into a one-row array and attached to rows; per-user genre
profiles keep at most ten genres. Everything that grows with users, movies
or ratings stays a distributed table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.functions.arms import md5_prefix_int
from reelcast.operators.common import attach_scalars
from reelcast.operators.ranking import dense_index, top_n_per_key

FACTOR_PRIMES = [3, 5, 7, 11]  # one stand-in factor component per prime


def index_mappings(interactions: DataFrame) -> DataFrame:
    """(kind, id, idx, n): dense indexes by first appearance (earliest time, then id)."""
    def one(key: str, kind: str) -> DataFrame:
        ent = interactions.groupBy(F.col(key).alias("id")).agg(
            F.min("timestamp").alias("_first"), F.count(F.lit(1)).alias("n"))
        idx = dense_index(ent, "id", ["_first", "id"])
        return idx.select(F.lit(kind).alias("kind"), "id", "idx", "n")
    return one("user_id", "user").unionByName(one("movie_id", "movie"))


def rating_matrix(interactions: DataFrame, mappings: DataFrame) -> DataFrame:
    users = mappings.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    items = mappings.where(F.col("kind") == "movie").select(F.col("id").alias("movie_id"), F.col("idx").alias("item_idx"))
    return (interactions.join(users, "user_id").join(items, "movie_id")
            .groupBy("user_idx", "item_idx").agg(F.sum("rating").cast("double").alias("value")))


def global_bias_stats(interactions: DataFrame) -> DataFrame:
    """(kind, id, n, bias, mu): unshrunk mean deviations from the global mean."""
    mu = interactions.agg(F.avg("rating").alias("mu"))

    def one(key: str, kind: str) -> DataFrame:
        g = interactions.groupBy(F.col(key).alias("id")).agg(
            F.count(F.lit(1)).alias("n"), F.avg("rating").alias("_m"))
        return attach_scalars(g, mu).select(F.lit(kind).alias("kind"), "id", "n",
                                            (F.col("_m") - F.col("mu")).alias("bias"), "mu")
    return one("user_id", "user").unionByName(one("movie_id", "movie"))


def residual_matrix(matrix: DataFrame, mappings: DataFrame, stats: DataFrame) -> DataFrame:
    ub = (mappings.where(F.col("kind") == "user").join(stats.where(F.col("kind") == "user"), ["kind", "id"])
          .select(F.col("idx").alias("user_idx"), F.col("bias").alias("bu"), "mu"))
    ib = (mappings.where(F.col("kind") == "movie").join(stats.where(F.col("kind") == "movie"), ["kind", "id"])
          .select(F.col("idx").alias("item_idx"), F.col("bias").alias("bi")))
    return (matrix.join(ub, "user_idx").join(ib, "item_idx")
            .select("user_idx", "item_idx",
                    (F.col("value") - F.col("mu") - F.col("bu") - F.col("bi")).alias("residual")))


def popular_movies(interactions: DataFrame, n_top: int = 50) -> DataFrame:
    """Top movies by rows x mean rating (mean rounded half-even to 2 places)."""
    per = interactions.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum("rating").cast("decimal(38,10)") / F.count(F.lit(1))).alias("_mean"))
    scored = per.select("movie_id", "n", F.bround(F.col("_mean"), 2).cast("double").alias("mean_rating"))
    scored = scored.withColumn("score", F.col("n") * F.col("mean_rating"))
    top = scored.orderBy(F.desc("score"), F.asc("movie_id")).limit(n_top)
    # at most n_top rows remain, so one ordered window over them is cheap
    rank = F.row_number().over(Window.orderBy(F.desc("score"), F.asc("movie_id")))
    return top.select(rank.cast("int").alias("rank"), "movie_id", "n", "mean_rating", "score")


def genre_profiles(gold: DataFrame, top_n: int = 10) -> DataFrame:
    """Each user's strongest genres with weights normalised over all genres."""
    weight = F.greatest(F.coalesce(F.col("rating").cast("double"), F.lit(3.0)), F.lit(3.0))
    rows = gold.select("user_id", F.explode(F.coalesce("genres", F.array().cast("array<string>"))).alias("genre"),
                       weight.alias("w"))
    per = rows.groupBy("user_id", "genre").agg(F.sum("w").alias("s"))
    totals = per.groupBy("user_id").agg(F.sum("s").alias("total"))
    weighted = per.join(totals, "user_id").select("user_id", "genre", (F.col("s") / F.col("total")).alias("weight"))
    return top_n_per_key(weighted, "user_id", [F.desc("weight"), F.asc("genre")], top_n).select(
        "user_id", "genre", "weight", "rank")


def _positive(c: Column) -> Column:
    return F.when(~F.isnan(c) & (c > 0), c)


def taste_profiles(gold: DataFrame) -> DataFrame:
    return gold.groupBy("user_id").agg(
        F.avg(_positive(F.col("vote_average"))).alias("avg_quality"),
        F.avg(_positive(F.col("popularity"))).alias("avg_popularity"))


def genre_vocab(genres_table: DataFrame, col: str = "genres") -> DataFrame:
    """One row: the sorted distinct genres (exact text) of ``genres_table``."""
    return (genres_table.select(F.explode(col).alias("g")).distinct()
            .agg(F.array_sort(F.collect_list("g")).alias("vocab")))


def multi_hot(genres: Column, vocab: Column) -> Column:
    return F.transform(vocab, lambda g: F.when(F.array_contains(genres, g), 1).otherwise(0))


def content_features(movie_ids: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie: genres, popularity, vote average, vote count and multi-hot vector."""
    feats = movie_ids.join(movies, "movie_id", "left").select(
        "movie_id",
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        F.coalesce("popularity", F.lit(0.0)).alias("popularity"),
        F.coalesce("vote_average", F.lit(0.0)).alias("vote_average"),
        F.coalesce("vote_count", F.lit(0.0)).alias("vote_count"))
    with_vocab = attach_scalars(feats, genre_vocab(feats))
    return with_vocab.select("movie_id", "genres", "popularity", "vote_average", "vote_count",
                             multi_hot(F.col("genres"), F.col("vocab")).alias("genre_vector"), "vocab")


SCALED = ["runtime", "vote_average", "vote_count", "popularity", "revenue", "budget"]


def neural_features(gold: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(training table, id encoders, scaling parameters).

    Ids are label-encoded in ascending text order; metadata columns are
    z-scored with the population deviation (a constant column gives 0).
    """
    meta = movies.select("movie_id", "revenue", "budget")
    base = gold.join(meta, "movie_id", "left")
    base = base.select("user_id", "movie_id", "rating",
                       F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
                       *[F.coalesce(F.when(~F.isnan(F.col(c)), F.col(c)), F.lit(0.0)).alias(c) for c in SCALED])
    users = dense_index(gold.select("user_id").distinct(), "user_id", ["user_id"], "code")
    items = dense_index(gold.select("movie_id").distinct(), "movie_id", ["movie_id"], "code")
    encoders = (users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "code")
                .unionByName(items.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), "code")))
    scaling = base.agg(*[e for c in SCALED for e in (F.avg(c).alias(f"mean_{c}"),
                                                     F.stddev_pop(c).alias(f"std_{c}"))])
    vocab = genre_vocab(base)
    table = attach_scalars(attach_scalars(base, scaling), vocab)
    table = (table.join(users.select("user_id", F.col("code").alias("user_code")), "user_id")
             .join(items.select("movie_id", F.col("code").alias("movie_code")), "movie_id"))

    def z(c: str) -> Column:
        sd = F.col(f"std_{c}")
        return F.when(sd > 0, (F.col(c) - F.col(f"mean_{c}")) / sd).otherwise(F.lit(0.0)).alias(f"scaled_{c}")

    out = table.select("user_code", "movie_code", F.col("rating").cast("int"),
                       multi_hot(F.col("genres"), F.col("vocab")).alias("genre_vector"), *[z(c) for c in SCALED])
    scaling_rows = scaling.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"mean_{c}").alias("mean"), F.col(f"std_{c}").alias("std"))
        for c in SCALED])).alias("s")).select("s.*")
    return out, encoders, scaling_rows


def stand_in_factors(id_col: Column) -> Column:
    """Fixed 4-component factors from an id: ((x * p) mod 17 - 8) / 16 per prime p,
    x = integer of the first 7 hex digits of MD5(id). Exact in binary."""
    x = md5_prefix_int(id_col, 7)
    return F.array(*[((F.pmod(x * p, F.lit(17)) - 8) / 16.0).cast("double") for p in FACTOR_PRIMES])


def aligned_vectors(users: DataFrame, movies_feats: DataFrame, profiles: DataFrame,
                    taste: DataFrame, default_quality: float = 5.0, default_popularity: float = 1.0) -> DataFrame:
    """Per user and per movie, vectors aligned on the movie genre vocabulary."""
    vocab = movies_feats.select("vocab").limit(1)
    prof = profiles.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("genre", "weight"))).alias("pm"))
    u = (users.join(prof, "user_id", "left").join(taste, "user_id", "left"))
    u = attach_scalars(u, vocab).select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"),
        F.transform("vocab", lambda g: F.coalesce(F.element_at(F.col("pm"), g), F.lit(0.0))
                    ).cast("array<double>").alias("genre_vector"),
        F.coalesce("avg_quality", F.lit(default_quality)).alias("quality"),
        F.coalesce("avg_popularity", F.lit(default_popularity)).alias("popularity"))
    m = movies_feats.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"),
                            F.col("genre_vector").cast("array<double>").alias("genre_vector"),
                            F.col("vote_average").alias("quality"), "popularity")
    return u.unionByName(m)
