"""Stream lines -> typed events, rejects, recommendation impressions.

``classify_lines`` is the single parsing plan. It keeps every input row and
adds a ``reason`` column (null for accepted lines), so accepted events and the
quarantine table are two filters of one projection and together cover the
input exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.functions.logparse import (
    LATENCY_PATTERN,
    RATING_PATTERN,
    RESULT_TAIL_PATTERN,
    STATUS_PATTERN,
    WATCH_PATTERN,
    after_first,
    parse_iso_utc,
    split_result_list,
    strip,
)

EVENT_KINDS = ("watch", "rating", "request")

EVENT_COLUMNS = ["msg_offset", "event_type", "ts", "user_id", "movie_id", "minute",
                 "rating", "status", "response_ms", "result_raw"]


def _first_group(text: Column, pattern: str, group: int) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def classify_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse ``value`` of every row; columns of the event plus ``reason``.

    Reasons: ``split`` (fewer than three comma parts, or empty time or user),
    ``time`` (time is not ISO-8601), ``kind`` (no watch, rating or request
    form). Precedence of kinds: watch, rating, request.

    The work is staged as successive projections so each intermediate value
    is computed once per row and the generated code stays compact.
    """
    keep = [F.col(c) for c in lines.columns]
    s1 = lines.select(*keep, F.split(strip(F.col(value_col)), ",", 3).alias("_parts"))
    s2 = s1.select(
        *keep,
        (F.size("_parts") >= 3).alias("_three"),
        strip(F.try_element_at(F.col("_parts"), F.lit(1))).alias("_time_raw"),
        strip(F.try_element_at(F.col("_parts"), F.lit(2))).alias("_user_raw"),
        strip(F.try_element_at(F.col("_parts"), F.lit(3))).alias("_rest"),
    )
    split_ok = F.col("_three") & (F.col("_time_raw") != "") & (F.col("_user_raw") != "")
    rest = F.col("_rest")
    s3 = s2.select(
        *keep, "_user_raw", "_rest",
        F.coalesce(split_ok, F.lit(False)).alias("_split_ok"),
        F.when(split_ok, parse_iso_utc(F.col("_time_raw"))).alias("_ts"),
        # cheap substring gates keep the regular expressions off most rows
        F.when(rest.contains("GET /data/m/"), F.regexp_extract(rest, WATCH_PATTERN, 1))
         .otherwise(F.lit("")).alias("_w_movie"),
        F.when(rest.contains("GET /data/m/"), F.regexp_extract(rest, WATCH_PATTERN, 2))
         .otherwise(F.lit("")).alias("_w_minute"),
        F.when(rest.contains("GET /rate/"), F.regexp_extract(rest, RATING_PATTERN, 1))
         .otherwise(F.lit("")).alias("_r_movie"),
        F.when(rest.contains("GET /rate/"), F.regexp_extract(rest, RATING_PATTERN, 2))
         .otherwise(F.lit("")).alias("_r_value"),
        (rest.contains("status") | rest.contains("result:")
         | rest.contains("recommendation request")).alias("_is_request"),
    )
    # regexp_extract yields '' on no match; the number group is never empty on a match.
    s4 = s3.select(
        *keep, "_user_raw", "_rest", "_split_ok", "_ts", "_w_movie", "_w_minute",
        "_r_movie", "_r_value",
        F.when(F.col("_w_minute") != "", F.lit("watch"))
         .when(F.col("_r_value") != "", F.lit("rating"))
         .when(F.col("_is_request"), F.lit("request")).alias("_kind"),
    )
    reason = (F.when(~F.col("_split_ok"), F.lit("split"))
              .when(F.col("_ts").isNull(), F.lit("time"))
              .when(F.col("_kind").isNull(), F.lit("kind")))
    s5 = s4.select("*", reason.alias("reason"))
    kind_col = F.col("_kind")
    result_text = strip(after_first(rest, "result:"))
    # The parsed fields leave through a one-element generator: filters on them
    # (accepted vs rejected) then apply to the parsed values instead of being
    # pushed below this point and re-parsing the line inside the filter.
    return s5.select(*keep, F.inline(F.array(F.struct(
        "reason",
        F.when(F.col("reason").isNull(), kind_col).alias("event_type"),
        F.col("_ts").alias("ts"),
        F.col("_user_raw").alias("user_id"),
        F.when(kind_col == "watch", strip(F.col("_w_movie")))
         .when(kind_col == "rating", strip(F.col("_r_movie"))).alias("movie_id"),
        F.when(kind_col == "watch", F.col("_w_minute").try_cast("int")).alias("minute"),
        F.when(kind_col == "rating", F.col("_r_value").try_cast("int")).alias("rating"),
        F.when(kind_col == "request", _first_group(rest, STATUS_PATTERN, 1).try_cast("int"))
         .alias("status"),
        F.when(kind_col == "request", _first_group(rest, LATENCY_PATTERN, 1).try_cast("int"))
         .alias("response_ms"),
        F.when(kind_col == "request",
               F.coalesce(strip(F.regexp_replace(result_text, RESULT_TAIL_PATTERN, "")), F.lit("")))
         .alias("result_raw"),
    ))))


def parse_events(lines: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Accepted lines as typed events (columns ``EVENT_COLUMNS``)."""
    df = classify_lines(lines).where(F.col("reason").isNull())
    if kinds is not None:
        df = df.where(F.col("event_type").isin(*kinds))
    return df.select(*EVENT_COLUMNS)


def reject_lines(lines: DataFrame) -> DataFrame:
    """Quarantine rows: offset, reason and the unchanged line."""
    return (classify_lines(lines)
            .where(F.col("reason").isNotNull())
            .select("msg_offset", "reason", "value"))


def watch_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == "watch").select(
        "msg_offset", "ts", "user_id", "movie_id", "minute")


def rating_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == "rating").select(
        "msg_offset", "ts", "user_id", "movie_id", "rating")


def request_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_type") == "request").select(
        "msg_offset", "ts", "user_id", "status", "response_ms", "result_raw")


def plausible_time(ts: Column) -> Column:
    """1970-01-01 <= ts <= 2100-01-01: drops clock errors such as 1969 stamps."""
    return ts.between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                      F.lit("2100-01-01 00:00:00").cast("timestamp_ntz"))


def recommendation_impressions(requests: DataFrame) -> DataFrame:
    """One row per recommended item of each request, position from 1.

    Blank lists are dropped, ids stripped, empty ids skipped, duplicates kept;
    the request status is ignored.
    """
    items = split_result_list(F.col("result_raw"))
    return (requests
            .where(F.col("result_raw").isNotNull() & (strip(F.col("result_raw")) != ""))
            .select("msg_offset", "ts", "user_id", F.posexplode(items).alias("pos", "movie_id"))
            .select("msg_offset", "ts", "user_id",
                    (F.col("pos") + 1).cast("int").alias("position"), "movie_id"))


def watch_summary(watches: DataFrame, min_minutes: int = 20) -> DataFrame:
    """Per (user, movie): first watch time and streamed-minute rows, >= min."""
    return (watches.groupBy("user_id", "movie_id")
            .agg(F.min("ts").alias("first_watch"), F.count(F.lit(1)).alias("minutes"))
            .where(F.col("minutes") >= min_minutes))


def watch_minutes_per_pair(watches: DataFrame) -> DataFrame:
    """Per (user, movie): non-null minute rows (repeats count) and latest ts."""
    return (watches.groupBy("user_id", "movie_id")
            .agg(F.count("minute").alias("watch_minutes"), F.max("ts").alias("last_ts")))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (user, movie): the latest; the higher rating on equal times.

    ``max_by`` over a (ts, rating) struct is an ordinary aggregate, so it is
    combined map-side before the shuffle.
    """
    return (ratings.groupBy("user_id", "movie_id")
            .agg(F.max(F.struct(F.col("ts"), F.col("rating"))).alias("m"))
            .select("user_id", "movie_id", F.col("m.rating").alias("rating"),
                    F.col("m.ts").alias("rated_ts")))


def events_between(events: DataFrame, kind: str, start_date: str, end_date: str) -> DataFrame:
    """Events of ``kind`` with start_date 00:00 <= ts <= end_date end of day."""
    start = F.lit(f"{start_date} 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{end_date} 23:59:59.999999").cast("timestamp_ntz")
    return (events.where((F.col("event_type") == kind) & F.col("ts").between(start, end)
                         & plausible_time(F.col("ts")))
            .drop("event_type"))
