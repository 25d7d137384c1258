"""Jobs over the raw event stream: parsing, quarantine, impressions, summaries.

Each job takes the session and the folder holding the input tables and
returns a DataFrame; jobs that publish tables also take an output folder
(default: below the session's shared checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.functions.arms import arm_of
from reelcast.operators import events as ev
from reelcast.session import cut_lineage, work_path
from reelcast.sources.sinks import MICRO_FORMAT, append_rows, derived_table, input_fingerprint, write_version
from reelcast.sources.tables import read_table, table_path


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines, spread over all cores when the files give fewer splits.

    A large log arrives as many files and row groups and parses in parallel
    as read; a log stored as one row group would otherwise parse in a single
    task, so it is dealt to the default parallelism first. Lines are dealt by
    hash, as Spark sorts what it deals round-robin and so holds all lines of a
    row group in memory.
    """
    df = read_table(spark, data_dir, "log_lines").select("msg_offset", "value")
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        df = df.repartition(target, "msg_offset", "value")
    return df


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line classified once per version of the input: the bronze layer.

    Parsing is the most expensive step shared by nearly every job, so its
    result is kept as a table in the shared work folder, keyed by the
    identity of the log files; later jobs over the same files read it instead
    of parsing again. The raw text is kept only for rejected lines.
    """
    key = log_key(spark, data_dir)

    def build() -> DataFrame:
        out = ev.classify_lines(lines(spark, data_dir))
        return out.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))

    return derived_table(spark, work_path(spark, "bronze_cache", key), build)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return classified(spark, data_dir).where(F.col("reason").isNull()).select(*ev.EVENT_COLUMNS)


def watches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.watch_events(events(spark, data_dir))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.rating_events(events(spark, data_dir))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.request_events(events(spark, data_dir))


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.recommendation_impressions(requests(spark, data_dir))


# ---------------------------------------------------------------- jobs

def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted line as a typed watch, rating or request event."""
    return events(spark, data_dir)


def line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the parser rejects, with reason split / time / kind."""
    return (classified(spark, data_dir).where(F.col("reason").isNotNull())
            .select("msg_offset", "reason", "value"))


def recommendation_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return impressions(spark, data_dir)


def watch_summary(spark: SparkSession, data_dir: str, min_minutes: int = 20) -> DataFrame:
    return ev.watch_summary(watches(spark, data_dir), min_minutes)


def watch_minutes_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.watch_minutes_per_pair(watches(spark, data_dir))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.latest_ratings(ratings(spark, data_dir))


def events_between(spark: SparkSession, data_dir: str, kind: str = "rating",
                   start_date: str = "2026-01-05", end_date: str = "2026-01-31") -> DataFrame:
    """Events of one kind in an inclusive date range, implausible times dropped."""
    return ev.events_between(events(spark, data_dir), kind, start_date, end_date)


def arm_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiment arm of every user seen in the stream (MD5 parity)."""
    users = events(spark, data_dir).select("user_id").distinct()
    return users.select("user_id", arm_of(F.col("user_id")).alias("arm"))


def ingest_log_batch(spark: SparkSession, data_dir: str, n: int = 10000,
                     kinds: tuple[str, ...] = ev.EVENT_KINDS, out_dir: str | None = None) -> DataFrame:
    """Bounded ingest: first ``n`` parsed events of ``kinds`` by offset, appended
    to one bronze table per kind (``<kind>_events``, partitioned by event date).

    The limit is the feature here (a bounded read of the stream); Spark plans
    it as a top-n by offset, so no full sort happens. Fails when no event of
    the chosen kinds exists.
    """
    picked = cut_lineage(events(spark, data_dir).where(F.col("event_type").isin(*kinds))
                         .orderBy("msg_offset").limit(n))
    if picked.limit(1).count() == 0:
        raise ValueError(f"no event of kinds {kinds} in the stream")
    root = out_dir or work_path(spark, "bronze")
    for kind in kinds:
        rows = picked.where(F.col("event_type") == kind).withColumn("event_date", F.to_date("ts"))
        append_rows(rows, f"{root}/{kind}_events", partition_by=["event_date"])
    return picked


def prediction_log_from_requests(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Request events -> prediction-log records filed by day.

    request_id is the SHA-256 of the stream offset (stable and unique). The
    ranked items are rebuilt from the request text with array functions, so
    no shuffle is needed.
    """
    reqs = requests(spark, data_dir)
    items = F.when(
        F.col("result_raw").isNull() | (F.trim(F.col("result_raw")) == ""),
        F.array().cast("array<string>"),
    ).otherwise(ev.split_result_list(F.col("result_raw")))
    topk = F.transform(items, lambda x: F.struct(x.alias("item_id"),
                                                 F.lit(None).cast("double").alias("score")))
    out = reqs.select(
        "msg_offset",
        F.sha2(F.col("msg_offset").cast("string"), 256).substr(1, 32).alias("request_id"),
        "ts", "user_id", topk.alias("topk"),
        F.col("response_ms").alias("latency_ms"), "status",
        F.to_date("ts").alias("day"),
    )
    if write:
        target = out_dir or work_path(spark, "prediction_log")
        path = write_version(out, target, fmt="json", partition_by=["day"], timestampNTZFormat=MICRO_FORMAT)
        return (spark.read.schema(out.schema).option("timestampNTZFormat", MICRO_FORMAT).json(path)
                .select(*out.columns))
    return out


def log_key(spark: SparkSession, data_dir: str) -> str:
    """Identity of the log files in ``data_dir`` (keys derived tables)."""
    return input_fingerprint(spark, [table_path(data_dir, "log_lines")])


def latest_log_files(spark: SparkSession, data_dir: str, n: int = 10000) -> DataFrame:
    """Parsed events of only the newest ``n`` log files by name."""
    from reelcast.sources.tables import read_newest
    return ev.parse_events(read_newest(spark, data_dir, "log_lines", n).select("msg_offset", "value"))
