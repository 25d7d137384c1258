"""Layer jobs: silver and gold interactions, dimensions, document validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.operators import documents as docs
from reelcast.operators import interactions as ix
from reelcast.operators.audiences import shared_audiences
from reelcast.operators.events import latest_ratings as latest_of
from reelcast.operators.events import watch_minutes_per_pair as minutes_of
from reelcast.plans.stream_events import events, log_key, ratings, watches
from reelcast.session import work_path
from reelcast.sources.sinks import derived_table, write_version
from reelcast.sources.tables import read_table


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.movie_dimension(read_table(spark, data_dir, "movie_docs"))


def silver_frames(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(rows before the sparsity filter, silver interactions).

    The per-pair aggregate is kept per version of the log files, like the
    parsed events, so jobs over the same input share it.
    """
    root = work_path(spark, "pairs_cache", log_key(spark, data_dir))
    return ix.silver_interactions(events(spark, data_dir),
                                  materialize=lambda df: derived_table(spark, root, lambda: df))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver interactions, kept per version of the log files: drift,
    feature and model jobs all read the same stored table."""
    root = work_path(spark, "silver_cache", log_key(spark, data_dir))
    return derived_table(spark, root, lambda: silver_frames(spark, data_dir)[1])


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return ix.gold_interactions(silver(spark, data_dir), movies(spark, data_dir))


# ---------------------------------------------------------------- jobs

def silver_interactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build silver from bronze watches and ratings, publish it and its report."""
    before, table = silver_frames(spark, data_dir)
    root = out_dir or work_path(spark, "silver")
    path = write_version(table, f"{root}/interactions")
    published = spark.read.parquet(path)
    write_version(ix.silver_report(before, published), f"{root}/quality_report", fmt="json")
    return published


def silver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    before, table = silver_frames(spark, data_dir)
    return ix.silver_report(before, table)


def gold_interactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Silver with movie metadata; fails on an empty metadata table."""
    meta = movies(spark, data_dir)
    if meta.limit(1).count() == 0:
        raise ValueError("movie metadata table is empty")
    table = ix.gold_interactions(silver(spark, data_dir), meta)
    path = write_version(table, out_dir or work_path(spark, "gold", "interactions"))
    return spark.read.parquet(path)


def movie_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies(spark, data_dir)


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.user_dimension(read_table(spark, data_dir, "user_docs"))


def validate_movie_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.validate_movie_docs(read_table(spark, data_dir, "movie_docs"))


def validate_user_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.validate_user_docs(read_table(spark, data_dir, "user_docs"))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    records = validate_movie_docs(spark, data_dir).unionByName(validate_user_docs(spark, data_dir))
    return docs.quality_summary(records)


def common_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.common_issues(validate_user_docs(spark, data_dir))


def implicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ix.implicit_ratings(minutes_of(watches(spark, data_dir)), movies(spark, data_dir))


def ratings_from_interactions(spark: SparkSession, data_dir: str, strategy: str = "hybrid",
                              min_interactions: int = 3) -> DataFrame:
    return ix.ratings_from_interactions(
        minutes_of(watches(spark, data_dir)), latest_of(ratings(spark, data_dir)),
        movies(spark, data_dir), strategy, min_interactions)


def sparse_filter_sequential(spark: SparkSession, data_dir: str, min_user: int = 5,
                             min_item: int = 3) -> DataFrame:
    rows = silver(spark, data_dir).select("user_id", "movie_id", "rating")
    return ix.sparse_filter_sequential(rows, min_user, min_item)


def smart_filter(spark: SparkSession, data_dir: str, min_interactions: int = 3) -> DataFrame:
    rows = silver(spark, data_dir).select("user_id", "movie_id", "rating")
    return ix.smart_filter(rows, min_interactions)


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return ix.dataset_shape(silver(spark, data_dir))


def also_watched(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` movies whose viewers overlap most with each movie's own, for "viewers also watched" lists."""
    return shared_audiences(silver(spark, data_dir), n)
