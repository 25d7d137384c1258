"""Serving logs and operations: prediction log summaries, lineage, request
validation and host availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcast.functions import jsondoc as J
from reelcast.functions.arms import arm_of
from reelcast.operators.common import attach_scalars


def latency_summary(served_lists: DataFrame, slow_ms: int = 600) -> DataFrame:
    lat = F.col("latency_ms")
    return served_lists.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(lat).alias("mean_ms"),
        F.percentile(lat, 0.95).alias("p95_ms"),
        F.percentile(lat, 0.5).alias("median_ms"),
        F.min(lat).alias("min_ms"),
        F.max(lat).alias("max_ms"),
        F.count_if(lat > slow_ms).alias("over_600"),
    ).select("n", "mean_ms", F.col("p95_ms").cast("double"), F.col("median_ms").cast("double"),
             "min_ms", "max_ms",
             F.when(F.col("mean_ms") > 0, 1000.0 / F.col("mean_ms")).alias("requests_per_s"),
             "over_600")


def list_diversity(served_lists: DataFrame) -> DataFrame:
    lists = served_lists.agg(F.count(F.lit(1)).alias("lists"))
    items = (served_lists.select(F.explode("topk.item_id").alias("item_id"))
             .where(F.col("item_id").isNotNull())
             .agg(F.count_distinct("item_id").alias("distinct_items")))
    return attach_scalars(lists, items)


def one_per_request(served_lists: DataFrame) -> DataFrame:
    """The earliest record of each request id (retries are logged twice).

    Records with equal times are ordered by version, commit and user, null
    first, so the choice never depends on partitioning.
    """
    cols = [c for c in served_lists.columns if c not in ("request_id", "ts")]
    order = [F.col(c).alias(f"_o_{c}")
             for c in ("model_version", "pipeline_git_commit", "user_id")]
    best = served_lists.groupBy("request_id").agg(
        F.min(F.struct(F.col("ts"), *order, *[F.col(c) for c in cols])).alias("r"))
    return best.select("request_id", "r.ts", *[F.col(f"r.{c}") for c in cols])


def served_list_text(served_lists: DataFrame) -> DataFrame:
    one = one_per_request(served_lists)
    return one.select(
        "request_id", "user_id",
        F.coalesce(F.size("topk"), F.lit(0)).cast("int").alias("n_items"),
        F.coalesce(F.array_join(F.col("topk.item_id"), ","), F.lit("")).alias("list_text"))


def prediction_lineage(served_lists: DataFrame, model_cards: DataFrame) -> DataFrame:
    """Each request's logged prediction with its model card (null when none)."""
    one = one_per_request(served_lists).select(
        "request_id", "ts", "user_id", "model_version", "pipeline_git_commit")
    cards = model_cards.select("model_version", "training_commit", "training_data_manifest", "created_at")
    return one.join(cards, "model_version", "left").select(
        "request_id", "ts", "user_id", "model_version", "pipeline_git_commit",
        "training_commit", "training_data_manifest", "created_at")


def model_version_labels(predictions: DataFrame, model_cards: DataFrame,
                         path_col: str = "model_path", production_version: str | None = None) -> DataFrame:
    """Label prediction records with a model version.

    The version is the nearest ``recsys-*`` folder in the model's storage
    path; failing that, the production pointer's version; failing that, the
    logged version, or 'unknown'. ``known_card`` tells whether a model card
    exists for the label.
    """
    from_path = F.regexp_extract(F.col(path_col), r"^(?:.*/)?(recsys-[^/]+)(?:/.*)?$", 1)
    label = F.coalesce(F.nullif(from_path, F.lit("")), F.lit(production_version),
                       F.when(F.col("model_version") != "unknown", F.col("model_version")),
                       F.lit("unknown"))
    labelled = predictions.withColumn("version_label", label)
    cards = model_cards.select(F.col("model_version").alias("version_label"), F.lit(True).alias("known_card"))
    return (labelled.join(cards, "version_label", "left")
            .withColumn("known_card", F.coalesce(F.col("known_card"), F.lit(False))))


def availability(probes: DataFrame) -> DataFrame:
    up = F.coalesce((F.col("http_status") == 200) & (F.col("body_status") == "healthy")
                    & F.col("model_loaded"), F.lit(False))
    return (probes.groupBy("target", F.date_trunc("hour", F.col("ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("probes"), F.count_if(up).alias("up"))
            .select("target", F.col("hour").cast("timestamp_ntz").alias("hour"), "probes", "up",
                    (F.col("up") / F.col("probes")).alias("availability")))


def validate_requests(requests: DataFrame, default_n: int = 20, max_n: int = 100) -> DataFrame:
    """Canonical user id and list size of each API request, with error codes.

    The id must be ASCII digits (after trimming spaces) with a positive value
    that fits a signed 64-bit integer; n defaults to ``default_n`` and must
    lie in 1..``max_n``. Parameters other than 'n' raise a warning.
    """
    raw_id = F.trim(F.col("raw_user_id"))
    digits_ok = raw_id.rlike(r"^[0-9]+$")
    as_dec = raw_id.try_cast("decimal(38,0)")
    fits = as_dec.isNotNull() & (as_dec > 0) & (as_dec <= F.lit(9223372036854775807).cast("decimal(38,0)"))
    user_id = F.when(digits_ok & fits, as_dec.cast("long"))
    raw_n = F.trim(F.col("raw_n"))
    n = F.when(F.col("raw_n").isNull(), F.lit(default_n)).otherwise(
        F.when(raw_n.rlike(r"^[+-]?[0-9]+$"), raw_n.try_cast("int")))
    n_ok = n.isNotNull() & n.between(1, max_n)
    error = F.when(user_id.isNull(), F.lit("INVALID_USER_ID")).when(~n_ok, F.lit("INVALID_PARAMETER"))
    extra = F.filter(F.coalesce(F.map_keys("params"), F.array().cast("array<string>")), lambda k: k != "n")
    warning = F.when(F.size(extra) > 0, F.lit("UNEXPECTED_PARAMETERS"))
    return requests.select("req_id", user_id.alias("user_id"), n.alias("n"),
                           error.alias("error_code"), warning.alias("warning"))


def refresh_movie_cache(cache: DataFrame, seen_ids: DataFrame, source: DataFrame) -> DataFrame:
    """New cache rows for movie ids seen in events but missing from the cache.

    Only missing ids are looked up in ``source`` (movie_id, fetched_at, doc);
    ids the source lacks are failed fetches and are omitted. Fetched
    documents are kept even when invalid, with their validity recorded.
    """
    from reelcast.operators.documents import validate_movie_docs

    missing = seen_ids.select("movie_id").distinct().join(cache.select("movie_id"), "movie_id", "left_anti")
    fetched = source.join(missing, "movie_id", "left_semi").select("movie_id", "fetched_at", "doc")
    checks = validate_movie_docs(fetched).select(F.col("entity_id").alias("movie_id"), "is_valid", "errors")
    return fetched.join(checks, "movie_id", "left")


def experiment_records(served: DataFrame, arm_col: str = "arm", n_logged: int = 10) -> DataFrame:
    """Experiment-log records from served lists: the first ``n_logged`` ids,
    the full list length, latency to two decimals, success when non-empty.

    ``served`` holds ts, user_id, the serving arm, requested size ``n``, the
    ranked ``items`` (array of ids), latency_ms and an optional error text.
    """
    size = F.coalesce(F.size("items"), F.lit(0))
    return served.select(
        F.col("ts").alias("timestamp"), F.lit(None).cast("string").alias("event_type"), "user_id",
        F.col(arm_col).alias("model"), F.col("n").cast("int").alias("n_requested"),
        size.cast("int").alias("n_returned"),
        F.round(F.col("latency_ms").cast("double"), 2).alias("response_time_ms"),
        ((size > 0) & F.col("error").isNull()).alias("success"),
        F.slice(F.coalesce("items", F.array().cast("array<string>")), 1, n_logged).alias("recommendations"),
        "error", F.lit(None).cast("string").alias("movie_id"), F.lit(None).cast("double").alias("rating"))


def impression_records(experiment_log: DataFrame) -> DataFrame:
    """One impression per logged recommendation with its position and a
    session id derived from the list record (stable across reruns)."""
    lists = experiment_log.where(F.col("event_type").isNull() & (F.coalesce(F.size("recommendations"), F.lit(0)) > 0))
    session = F.substring(F.sha2(F.concat_ws("|", F.col("timestamp").cast("string"), "user_id",
                                             F.coalesce("model", F.lit("")),
                                             F.array_join("recommendations", ",")), 256), 1, 32)
    return lists.select("timestamp", F.lit("impression").alias("event_type"), "user_id", "model",
                        session.alias("session_id"),
                        F.posexplode("recommendations").alias("p", "movie_id")).select(
        "timestamp", "event_type", "user_id", "movie_id", "model",
        (F.col("p") + 1).cast("int").alias("position"), "session_id")


def response_records(watches: DataFrame, ratings: DataFrame, impressions: DataFrame) -> DataFrame:
    """Tracker records of watches and ratings, each linked to the last recommendation before it.

    ``watches`` has one row per watched pair (``first_watch``, ``minutes``),
    ``ratings`` one per rating event. A response belongs to the latest impression
    of the same user and movie that is not after it; at equal times the highest
    ``msg_offset`` counts. Recommendations and responses of a pair are merged in
    time order and the last recommendation is carried forward, so no response is
    joined with all recommendations of a busy user.
    """
    none = F.lit(None).cast("double")
    watched = watches.select("user_id", "movie_id", F.col("first_watch").alias("timestamp"), F.lit("watch").alias("interaction_type"),
                             F.col("minutes").cast("double").alias("watch_duration_minutes"), none.alias("rating_value"))
    rated = ratings.select("user_id", "movie_id", F.col("ts").alias("timestamp"), F.lit("rate").alias("interaction_type"),
                           none.alias("watch_duration_minutes"), F.col("rating").cast("double").alias("rating_value"))
    shown = impressions.select("user_id", "movie_id", F.col("ts").alias("timestamp"), "msg_offset")
    merged = watched.unionByName(rated).unionByName(shown, allowMissingColumns=True)
    # at equal times recommendations come first, the highest offset last among them
    order = Window.partitionBy("user_id", "movie_id").orderBy(
        "timestamp", F.col("interaction_type").isNotNull(), "msg_offset")
    linked = merged.withColumn("session_id", F.last("msg_offset", ignorenulls=True).over(order).cast("string"))
    return linked.where(F.col("interaction_type").isNotNull()).select(
        "timestamp", F.lit("interaction").alias("event_type"), "user_id", "movie_id", "interaction_type",
        F.when(F.col("session_id").isNotNull(), arm_of(F.col("user_id"))).alias("model"),
        "session_id", "watch_duration_minutes", "rating_value")


def feedback_records(responses: DataFrame) -> DataFrame:
    """Experiment-log feedback rows for the ratings that follow a recommendation."""
    return responses.where((F.col("interaction_type") == "rate") & F.col("session_id").isNotNull()).select(
        "timestamp", F.lit("feedback").alias("event_type"), "user_id", "model", "movie_id", F.col("rating_value").alias("rating"))


def model_version_outcomes(served_lists: DataFrame, watches: DataFrame, model_cards: DataFrame, window_days: int = 7) -> DataFrame:
    """Per model version: lists served, latency and watch-through, next to the card's offline error.

    ``watches`` has one row per watched pair with its ``first_watch``. Records
    equal in every column count once. A recommended item counts as watched when
    its pair's first watch comes 0 to ``window_days`` days after the list.
    """
    lists = served_lists.distinct()
    shown = lists.select("model_version", "user_id", "ts", F.explode("topk.item_id").alias("movie_id")).where("movie_id is not null")
    delay = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("first_watch"))
    items = shown.join(watches.select("user_id", "movie_id", "first_watch"), ["user_id", "movie_id"], "left").select(
        "model_version", F.coalesce(delay.between(0, window_days * 86_400_000_000), F.lit(False)).alias("watched"))
    both = lists.select("model_version", "user_id", "latency_ms", F.lit(True).alias("is_list")).unionByName(items, allowMissingColumns=True)
    counts = both.groupBy("model_version").agg(
        F.count("is_list").alias("lists"), F.count_distinct("user_id").alias("users"), F.count("watched").alias("impressions"),
        F.count_if("watched").alias("watched"), F.avg("latency_ms").alias("mean_latency_ms"))
    rmse = J.field(J.parse_object(F.col("metrics_offline")), "rmse")
    cards = model_cards.select("model_version", F.when(J.is_number(rmse), J.as_number(rmse)).alias("offline_rmse"))
    return counts.join(cards, "model_version", "left").select(
        "model_version", "lists", "users", "impressions", "watched",
        F.coalesce(F.try_divide(100.0 * F.col("watched"), F.col("impressions")), F.lit(0.0)).alias("rate"), "mean_latency_ms", "offline_rmse")
