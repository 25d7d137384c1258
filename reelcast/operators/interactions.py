"""Bronze events -> silver interactions -> gold (with movie metadata).

All steps are joins and aggregations on (user_id, movie_id), user_id or
movie_id keys. Activity filters count with ``groupBy`` (partial aggregation
map-side) and keep rows with ``left_semi`` joins against the qualifying keys,
so a very active user is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.operators.common import attach_scalars
from reelcast.operators.events import latest_ratings, watch_minutes_per_pair
from reelcast.session import cut_lineage

SILVER_COLUMNS = ["user_id", "movie_id", "watch_minutes", "timestamp", "rating"]
GOLD_MOVIE_COLUMNS = ["title", "genres", "year", "runtime", "vote_average", "vote_count", "popularity"]


def require_columns(df: DataFrame, *names: str) -> None:
    """Fail before planning when required key columns are missing."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def minutes_to_rating(minutes: Column) -> Column:
    """Watch rule: <=0 -> 1, <=20 -> 2, <=45 -> 3, <=90 -> 4, else 5."""
    return (F.when(minutes <= 0, 1).when(minutes <= 20, 2).when(minutes <= 45, 3)
            .when(minutes <= 90, 4).otherwise(5))


def implicit_rating(minutes: Column, runtime: Column) -> tuple[Column, Column]:
    """(rating, method) from watched minutes and the movie runtime.

    m <= 0 -> 1 ('none'); with runtime > 0 ('share') the watched share
    s = m / runtime maps < .15 -> 1, < .35 -> 2, < .60 -> 3, < .85 -> 4, else 5;
    otherwise ('minutes') m <= 10 -> 2, <= 30 -> 3, <= 60 -> 4, else 5.
    NaN runtimes count as unknown.
    """
    rt = F.when(~F.isnan(runtime), runtime)
    share = minutes / rt
    has_rt = rt.isNotNull() & (rt > 0)
    rating = (F.when(minutes <= 0, 1)
              .when(has_rt, F.when(share < 0.15, 1).when(share < 0.35, 2).when(share < 0.60, 3)
                    .when(share < 0.85, 4).otherwise(5))
              .when(minutes <= 10, 2).when(minutes <= 30, 3).when(minutes <= 60, 4).otherwise(5))
    method = F.when(minutes <= 0, "none").when(has_rt, "share").otherwise("minutes")
    return rating.cast("int"), method


def merge_watch_ratings(events: DataFrame, materialize=cut_lineage) -> DataFrame:
    """Pairs watched, with their latest explicit rating (rated-only pairs drop).

    Watches and ratings are summarised per (user, movie) in one aggregation
    over the parsed stream. When the stream holds no rating at all, ratings
    come from the watch rule; otherwise an unrated pair gets the minimum
    rating 1. Ratings clip to 1..5.
    """
    # Watches are counted first, as the latest rating is found by sorting and few events are ratings.
    keys, latest = ["user_id", "movie_id"], F.struct("ts", "rating")
    watched = (events.where(F.col("event_type") == "watch").groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("_watch_rows"), F.count("minute").alias("watch_minutes"), F.max("ts").alias("last_ts")))
    rated = events.where(F.col("event_type") == "rating").groupBy(*keys).agg(F.max(latest).alias("_latest"))
    pairs = (watched.unionByName(rated, allowMissingColumns=True).groupBy(*keys)
             .agg(F.coalesce(F.max("_watch_rows"), F.lit(0)).alias("_watch_rows"),
                  F.coalesce(F.max("watch_minutes"), F.lit(0)).alias("watch_minutes"),
                  F.max("last_ts").alias("last_ts"), F.first("_latest", ignorenulls=True).alias("_latest")))
    # One row per pair: far smaller than the stream and read more than once.
    pairs = materialize(pairs)
    flag = pairs.agg((F.count("_latest") > 0).alias("_has_ratings"))
    watched = pairs.where(F.col("_watch_rows") > 0)
    rating = F.when(F.col("_has_ratings"), F.coalesce(F.col("_latest.rating"), F.lit(1))).otherwise(
        minutes_to_rating(F.col("watch_minutes")))
    return attach_scalars(watched, flag).select(
        "user_id", "movie_id", "watch_minutes", F.col("last_ts").alias("timestamp"),
        F.least(F.greatest(rating, F.lit(1)), F.lit(5)).cast("int").alias("rating"),
    )


def keep_keys(df: DataFrame, key: str, min_rows: int, counted_on: DataFrame | None = None) -> DataFrame:
    """Rows whose ``key`` has at least ``min_rows`` rows in ``counted_on``."""
    source = df if counted_on is None else counted_on
    keys = (source.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= min_rows).select(key))
    return df.join(keys, key, "left_semi").select(*df.columns)


def sparse_filter_sequential(df: DataFrame, min_user: int, min_item: int) -> DataFrame:
    """Keep active users, then recount and keep movies with enough remaining rows.

    One pass, not a fixed point: a user may end below ``min_user``.
    """
    users_kept = keep_keys(df, "user_id", min_user)
    return keep_keys(users_kept, "movie_id", min_item)


def smart_filter(df: DataFrame, min_interactions: int) -> DataFrame:
    """Keep rows whose user and movie both have enough rows in the input."""
    return keep_keys(keep_keys(df, "user_id", min_interactions, counted_on=df),
                     "movie_id", min_interactions, counted_on=df)


def silver_interactions(events: DataFrame, min_user: int = 2, min_item: int = 2,
                        materialize=cut_lineage) -> tuple[DataFrame, DataFrame]:
    """(before_filter, silver): merged pairs and the sparsity-filtered table.

    ``materialize`` stores the per-pair aggregate (by default in the shared
    checkpoint folder) before the filters read it.
    """
    merged = clean_types(merge_watch_ratings(events, materialize)).select(*SILVER_COLUMNS)
    require_columns(merged, "user_id", "movie_id")
    return merged, sparse_filter_sequential(merged, min_user, min_item).select(*SILVER_COLUMNS)


def silver_report(before: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows before/after the sparsity filter, retention, shape and histogram."""
    initial = before.agg(F.count(F.lit(1)).alias("initial_rows"))
    summary = silver.agg(
        F.count(F.lit(1)).alias("final_rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
        F.avg("rating").alias("mean_rating"),
    )
    hist = silver.groupBy("rating").agg(F.count(F.lit(1)).alias("rating_count"))
    return attach_scalars(attach_scalars(hist, initial), summary).select(
        F.col("rating").cast("int"), "rating_count", "initial_rows", "final_rows",
        (F.col("initial_rows") - F.col("final_rows")).alias("removed_rows"),
        F.when(F.col("initial_rows") > 0, F.col("final_rows") / F.col("initial_rows")).alias("retention"),
        "users", "movies",
        (1 - F.col("final_rows") / (F.col("users") * F.col("movies"))).alias("sparsity"),
        "mean_rating",
    )


def gold_interactions(silver: DataFrame, movies: DataFrame) -> DataFrame:
    """Silver rows with movie metadata (left join; the document rating is not carried)."""
    require_columns(silver, "user_id", "movie_id")
    meta = movies.select("movie_id", *GOLD_MOVIE_COLUMNS)
    return silver.join(meta, "movie_id", "left").select(*SILVER_COLUMNS, *GOLD_MOVIE_COLUMNS)


def dataset_shape(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
    ).select("rows", "users", "movies",
             F.when(F.col("rows") > 0, 1 - F.col("rows") / (F.col("users") * F.col("movies")))
              .alias("sparsity"))


def implicit_ratings(minutes: DataFrame, movies: DataFrame) -> DataFrame:
    """Per watched pair: implicit 1-5 rating and the rule that produced it."""
    rt = movies.select("movie_id", "runtime")
    joined = minutes.join(rt, "movie_id", "left")
    rating, method = implicit_rating(F.col("watch_minutes"), F.col("runtime"))
    return joined.select("user_id", "movie_id", "watch_minutes", rating.alias("rating"),
                         method.alias("method"))


def ratings_from_interactions(minutes: DataFrame, latest: DataFrame, movies: DataFrame,
                              strategy: str = "hybrid", min_interactions: int = 3) -> DataFrame:
    """Model ratings: explicit where given, else implicit; then the activity filter.

    An explicit rating outside 1 to 5 is dropped, not replaced by an implicit one.
    """
    if strategy not in ("hybrid", "explicit_only", "implicit_only"):
        raise ValueError(f"unknown strategy {strategy!r}")
    joined = (minutes.join(latest.select("user_id", "movie_id", "rating"), ["user_id", "movie_id"], "left")
              .join(movies.select("movie_id", "runtime"), "movie_id", "left"))
    explicit = F.when(F.col("rating").between(1, 5), F.col("rating"))
    implicit = F.when(F.col("watch_minutes") > 0,
                      implicit_rating(F.col("watch_minutes"), F.col("runtime"))[0])
    chosen = {"hybrid": F.when(F.col("rating").isNull(), implicit).otherwise(explicit), "explicit_only": explicit,
              "implicit_only": implicit}[strategy]
    rated = joined.select("user_id", "movie_id", chosen.cast("int").alias("rating")).where(
        F.col("rating").isNotNull())
    return smart_filter(rated, min_interactions)


def clean_types(df: DataFrame, min_rating: int = 1, max_rating: int = 5) -> DataFrame:
    """Drop rows without ids, ids as text, minutes default 0, rating coerced
    to a whole number in [min_rating, max_rating] (missing -> min_rating)."""
    rating = F.coalesce(F.col("rating").try_cast("double"), F.lit(float(min_rating)))
    rating = F.least(F.greatest(rating, F.lit(float(min_rating))), F.lit(float(max_rating)))
    return (df.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
            .withColumn("user_id", F.col("user_id").cast("string"))
            .withColumn("movie_id", F.col("movie_id").cast("string"))
            .withColumn("watch_minutes", F.coalesce(F.col("watch_minutes"), F.lit(0)).cast("long"))
            .withColumn("rating", F.floor(rating).cast("int")))


def silver_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """``after`` with ``change``: 'new', 'changed' or 'same' against an earlier silver table (None: no table yet)."""
    if before is None:
        return after.withColumn("change", F.lit("new"))
    values = ["watch_minutes", "timestamp", "rating"]
    known = before.select("user_id", "movie_id", F.struct(*values).alias("_known"))
    change = (F.when(F.col("_known").isNull(), "new")
              .when(F.col("_known").eqNullSafe(F.struct(*values)), "same").otherwise("changed"))
    return after.join(known, ["user_id", "movie_id"], "left").select(*SILVER_COLUMNS, change.alias("change"))
