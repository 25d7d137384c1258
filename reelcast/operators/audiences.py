"""Movies with overlapping audiences.

Two movies share a user wherever both are on that user's list, so a list of n
movies adds n * n / 2 pairs. Lists are cut into blocks of bounded length and
pairs of blocks are dealt to all tasks: a user who has watched most of the
catalogue is spread like any other. Pairs are counted before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.operators.ranking import global_rank, top_n_per_key
from reelcast.session import cut_lineage

BLOCK_MOVIES = 128


def shared_audiences(interactions: DataFrame, n: int, block_movies: int = BLOCK_MOVIES) -> DataFrame:
    """``(movie_id, rank, similar_id, common_users, similarity)``: the ``n`` closest audiences of each movie.

    An audience is the set of users with a row for the movie. ``similarity`` is the
    number of common users divided by that of users in either audience; ties go to
    the smaller id. Rows without a user or movie count for nothing, repeated ones
    once. Movies that share no user with another have no rows.
    """
    audience = cut_lineage(interactions.select("user_id", "movie_id").dropna().distinct())
    movies = global_rank(audience.groupBy("movie_id").agg(F.count(F.lit(1)).alias("viewers")), None, "movie")
    lists = audience.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block_movies).alias("blocks"))
    blocks = cut_lineage(audience.join(movies, "movie_id").join(lists, "user_id").groupBy(
        "user_id", F.pmod("movie", "blocks").alias("block")).agg(F.collect_list("movie").alias("movies")))
    other = blocks.select("user_id", F.col("block").alias("other"), F.col("movies").alias("others"))
    met = blocks.join(other, "user_id").where("block <= other").repartition("user_id", "block", "other")
    # within one block both orders of a pair occur, across blocks one of them
    pairs = met.select("block", "other", "others", F.explode("movies").alias("a")).select(
        "block", "other", "a", F.explode("others").alias("b")).where("block < other or a < b")
    shared = cut_lineage(pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(
        F.count(F.lit(1)).alias("common_users")))
    both = shared.union(shared.select("b", "a", "common_users"))
    own = movies.select(F.col("movie").alias("a"), "movie_id", F.col("viewers").alias("own"))
    theirs = movies.select(F.col("movie").alias("b"), F.col("movie_id").alias("similar_id"), F.col("viewers").alias("theirs"))
    scored = both.join(own, "a").join(theirs, "b").withColumn(
        "similarity", F.col("common_users") / (F.col("own") + F.col("theirs") - F.col("common_users")))
    return top_n_per_key(scored, "movie_id", [F.desc("similarity"), F.asc("similar_id")], n).select(
        "movie_id", "rank", "similar_id", "common_users", "similarity")
