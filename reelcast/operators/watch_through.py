"""Watch-through: did a recommended movie get watched for long enough, soon enough?

An impression is *watched through* when its (user, movie) pair has at least
``min_minutes`` streamed minutes and the pair's first watch falls 0..7 days
after the recommendation, both ends inclusive. One watch may credit many
impressions. Watches are summarised per pair *before* the join (map-side
partial aggregation), so the join sees one row per watched pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.functions.arms import arm_of
from reelcast.functions.times import seconds_between, within_days_after
from reelcast.operators.common import attach_scalars, per_arm_and_total
from reelcast.operators.ranking import exact_median
from reelcast.operators.events import plausible_time, watch_summary

ARMS = ("A", "B")


def attribute_impressions(impressions: DataFrame, summary: DataFrame,
                          window_days: int = 7) -> DataFrame:
    """Left join impressions to watched pairs, with delay and the credit flag."""
    joined = impressions.join(summary, ["user_id", "movie_id"], "left")
    return joined.select(
        "msg_offset", "position", "user_id", "movie_id", "ts", "first_watch", "minutes",
        seconds_between(F.col("ts"), F.col("first_watch")).alias("delay_s"),
        within_days_after(F.col("ts"), F.col("first_watch"), window_days).alias("watched_through"),
    )


def rate_from_counts(rows: DataFrame, group_col: str) -> DataFrame:
    out = rows.select(
        F.col("arm").alias(group_col),
        F.coalesce(F.col("impressions"), F.lit(0)).cast("long").alias("impressions"),
        F.coalesce(F.col("watched"), F.lit(0)).cast("long").alias("watched"),
    )
    return out.withColumn(
        "rate",
        F.when(F.col("impressions") > 0, F.col("watched") * 100.0 / F.col("impressions"))
         .otherwise(F.lit(0.0)))


def watch_through_by_arm(spark: SparkSession, impressions: DataFrame, watches: DataFrame,
                         min_minutes: int = 20, window_days: int = 7) -> DataFrame:
    """Impressions and watched-through impressions per arm and overall."""
    imps = impressions.where(plausible_time(F.col("ts")))
    attributed = attribute_impressions(imps, watch_summary(watches, min_minutes), window_days)
    rows = per_arm_and_total(attributed, arm_of(F.col("user_id")),
                             [F.count(F.lit(1)).alias("impressions"),
                              F.count_if(F.col("watched_through")).alias("watched")],
                             [*ARMS, "all"])
    return rate_from_counts(rows, "arm")


def attribution_rows(impressions: DataFrame, watches: DataFrame, min_minutes: int = 20,
                     window_days: int = 7) -> DataFrame:
    imps = impressions.where(plausible_time(F.col("ts")))
    return attribute_impressions(imps, watch_summary(watches, min_minutes), window_days)


def watch_through_insights(attributed: DataFrame) -> DataFrame:
    """Users, movies, impressions per user; minutes and median delay of credits.

    The median delay is exact and computed with a distributed rank, since
    delays are continuous and could not be buffered per distinct value.
    """
    credited = F.col("watched_through")
    summary = attributed.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
        F.count(F.lit(1)).alias("_impressions"),
        F.avg(F.when(credited, F.col("minutes"))).alias("mean_minutes"),
    )
    delays = attributed.where(credited).select((F.col("delay_s") / 3600.0).alias("delay_h"))
    median = exact_median(delays, "delay_h")
    return attach_scalars(summary, median).select(
        "users", "movies",
        F.when(F.col("users") > 0, F.col("_impressions") / F.col("users")).alias("impressions_per_user"),
        F.col("mean_minutes").cast("double").alias("mean_minutes"),
        F.col("median").cast("double").alias("median_delay_h"),
    )


def week_start_of(ts_col) -> F.Column:
    """Thursday 00:00 that starts the Thursday-to-Wednesday week holding ``ts``."""
    d = F.to_date(ts_col)
    # dayofweek: Sunday=1 .. Saturday=7; Thursday=5
    back = F.pmod(F.dayofweek(d) - F.lit(5), F.lit(7))
    return F.date_sub(d, back)


def weekly_watch_through(impressions: DataFrame, watches: DataFrame, min_minutes: int = 20,
                         window_days: int = 7, as_of: str | None = None) -> DataFrame:
    """Per Thursday week w: watches in [w, w+7d) against impressions in [w-7d, w+7d).

    Each impression belongs to exactly two weeks (its own and the next), so it
    is replicated twice, never more; watches are summarised per (week, pair).
    """
    imps = impressions.where(plausible_time(F.col("ts")))
    if as_of is not None:
        # Only one week is wanted: prune both inputs to its time span first.
        week = last_complete_week_start(as_of)
        lo = F.date_sub(week, 7).cast("timestamp_ntz")
        hi = F.date_add(week, 7).cast("timestamp_ntz")
        imps = imps.where((F.col("ts") >= lo) & (F.col("ts") < hi))
        watches = watches.where((F.col("ts") >= week.cast("timestamp_ntz")) & (F.col("ts") < hi))
    own = week_start_of(F.col("ts"))
    imp_weeks = imps.select("*", F.explode(F.array(own, F.date_add(own, 7))).alias("week_start"))
    wsum = (watches.where(plausible_time(F.col("ts")))
            .groupBy(week_start_of(F.col("ts")).alias("week_start"), "user_id", "movie_id")
            .agg(F.min("ts").alias("first_watch"), F.count(F.lit(1)).alias("minutes"))
            .where(F.col("minutes") >= min_minutes))
    joined = imp_weeks.join(wsum, ["week_start", "user_id", "movie_id"], "left")
    credited = within_days_after(F.col("ts"), F.col("first_watch"), window_days)
    out = (joined.groupBy("week_start")
           .agg(F.count(F.lit(1)).alias("impressions"), F.count_if(credited).alias("watched"))
           .withColumn("rate", F.when(F.col("impressions") > 0,
                                      F.col("watched") * 100.0 / F.col("impressions")).otherwise(0.0)))
    if as_of is not None:
        out = out.where(F.col("week_start") == last_complete_week_start(as_of))
    return out


def last_complete_week_start(as_of: str) -> F.Column:
    """Start of the latest Thursday week ending before ``as_of``'s date.

    On a Wednesday the week ending that day is not complete, so it is the week
    before; this is next_day(as_of - 8 days, 'Wed') - 6 days.
    """
    d = F.to_date(F.lit(as_of))
    return F.date_sub(F.next_day(F.date_sub(d, 8), "Wed"), 6)
