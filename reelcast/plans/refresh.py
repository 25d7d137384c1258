"""Jobs that carry state from run to run: deliveries, response logs and retraining decisions.

Stored tables lie below ``out_dir``; without one, each call starts a folder of
its own below the session's shared work folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.operators import documents as docs
from reelcast.operators import drift as dr
from reelcast.operators import events as ev
from reelcast.operators import interactions as ix
from reelcast.operators import serving as sv
from reelcast.plans.layers import movies, silver
from reelcast.plans.stream_events import events as parsed_events
from reelcast.plans.stream_events import impressions, ratings, watches
from reelcast.session import cut_lineage, run_id, work_path
from reelcast.sources.files import scan_bronze
from reelcast.sources.sinks import append_new_rows, append_rows, latest_version, write_version
from reelcast.sources.tables import read_table


def store_delivery(lines: DataFrame, bronze_dir: str) -> int:
    """Parse delivered lines and add those not stored yet to the bronze tables; return how many.

    A line is known by its ``msg_offset``, so a repeated delivery changes nothing.
    """
    events = cut_lineage(ev.parse_events(lines.select("msg_offset", "value")).withColumn("event_date", F.to_date("ts")))
    return sum(append_new_rows(events.where(F.col("event_type") == kind), f"{bronze_dir}/{kind}_events", "msg_offset", ["event_date"])
               for kind in ev.EVENT_KINDS)


def stored_interactions(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """All watches and ratings of the bronze tables as one event table."""
    kinds = [scan_bronze(spark, bronze_dir, kind).withColumn("event_type", F.lit(kind)) for kind in ("watch", "rating")]
    return kinds[0].unionByName(kinds[1], allowMissingColumns=True)


def refresh_layers(spark: SparkSession, lines: DataFrame, movie_table: DataFrame, root: str) -> str | None:
    """Take in one delivery and bring silver, its quality report and gold up to date.

    Returns the path of the current silver version, None as long as no watch has
    been stored. A delivery that adds no event writes nothing.
    """
    added = store_delivery(lines, f"{root}/bronze")
    try:
        events = stored_interactions(spark, f"{root}/bronze")
    except FileNotFoundError:
        return None
    current = latest_version(spark, f"{root}/silver")
    if current and not added:
        return current
    before, table = ix.silver_interactions(events)
    current = write_version(table, f"{root}/silver")
    published = spark.read.parquet(current)
    write_version(ix.silver_report(before, published), f"{root}/quality_report", fmt="json")
    write_version(ix.gold_interactions(published, movie_table), f"{root}/gold")
    return current


def incremental_refresh(spark: SparkSession, data_dir: str, cut: str = "2026-02-02 00:00:00",
                        out_dir: str | None = None) -> DataFrame:
    """Silver after a second delivery, each pair marked as new, changed or the same since the first.

    Lines that arrived before ``cut`` are the first delivery, all others the second.
    """
    root = out_dir or work_path(spark, "refresh", run_id())
    lines, movie_table = read_table(spark, data_dir, "log_lines"), movies(spark, data_dir)
    early = F.coalesce(F.col("arrived_at") < F.lit(cut).cast("timestamp_ntz"), F.lit(False))
    first, second = (refresh_layers(spark, lines.where(part), movie_table, root) for part in (early, ~early))
    if second is None:  # no watch at all, so silver is empty
        return ix.silver_changes(None, silver(spark, data_dir))
    return ix.silver_changes(first and spark.read.parquet(first), spark.read.parquet(second))


def response_log_from_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Watches and ratings of the stream as tracker responses to the recommendation before them.

    The records are appended to the response log; ratings that follow a
    recommendation also go to the experiment log as feedback.
    """
    root = out_dir or work_path(spark, "tracker", run_id())
    records = cut_lineage(sv.response_records(
        ev.watch_summary(watches(spark, data_dir), min_minutes=1), ratings(spark, data_dir), impressions(spark, data_dir)))
    append_rows(records, f"{root}/responses")
    append_rows(sv.feedback_records(records), f"{root}/experiment_log")
    return records


DECISIONS = "run_date date, baseline_date date, rating_p double, activity_p double, popularity_psi double, retrain boolean"


def retraining_decisions(weeks: list[date], tests: dict[tuple[date, date], tuple[float, float, float]],
                         alpha: float = 0.05, psi_limit: float = 0.1) -> list[tuple]:
    """Walk the weekly runs in order: drift against the current baseline retrains and replaces it.

    ``tests`` holds the p-values of ratings and activity and the popularity PSI of
    each (baseline, run). The first run has no baseline and always trains.
    """
    baseline, out = None, []
    for week in sorted(weeks):
        found = tests[baseline, week] if baseline else (None, None, None)
        retrain = baseline is None or found[0] < alpha or found[1] < alpha or found[2] >= psi_limit
        out.append((week, baseline, *found, retrain))
        baseline = week if retrain else baseline
    return out


def drift_triggered_retraining(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Week by week, whether ratings, activity or popularity have drifted since the last training.

    Stores the three distributions of every week that became a baseline, and one
    drift report per run.
    """
    return weekly_retraining(silver(spark, data_dir), out_dir or work_path(spark, "retraining", run_id()))


def weekly_retraining(interactions: DataFrame, root: str) -> DataFrame:
    spark = interactions.sparkSession
    samples = cut_lineage(dr.weekly_samples(interactions))
    # one row per pair of weeks
    tests = {(r.baseline_date, r.run_date): (r.rating_p, r.activity_p, r.popularity_psi) for r in dr.weekly_tests(samples).collect()}
    weeks = [r.run_date for r in samples.select("run_date").distinct().collect()]
    runs = spark.createDataFrame(retraining_decisions(weeks, tests), DECISIONS)
    write_version(samples.join(runs.where("retrain").select("run_date"), "run_date"), f"{root}/baselines", partition_by=["run_date"])
    write_version(runs.withColumn("day", F.col("run_date")), f"{root}/drift_reports", fmt="json", partition_by=["day"])
    return runs


def metadata_cache_sync(spark: SparkSession, data_dir: str, as_of: str = "2026-01-20 00:00:00", out_dir: str | None = None) -> DataFrame:
    """The document cache after fetching what movies and users of the stream lack, stored with its quality records.

    Documents fetched before ``as_of`` are the cache, later ones what the source would deliver.
    """
    root = out_dir or work_path(spark, "metadata_cache", run_id())
    known = [read_table(spark, data_dir, f"{kind}_docs").select(F.lit(kind).alias("entity_type"), F.col(key).alias("cache_key"), "fetched_at", "doc")
             for kind, key in (("movie", "movie_id"), ("user", "doc_key"))]
    documents = known[0].unionByName(known[1])
    cached = F.coalesce(F.col("fetched_at") < F.lit(as_of).cast("timestamp_ntz"), F.lit(False))
    used = parsed_events(spark, data_dir).where(F.col("event_type").isin("watch", "rating")).select(F.inline(F.array(
        F.struct(F.lit("movie").alias("entity_type"), F.col("movie_id").alias("cache_key")),
        F.struct(F.lit("user").alias("entity_type"), F.concat(F.lit("user_"), F.col("user_id")).alias("cache_key")))))
    synced = spark.read.parquet(write_version(docs.sync_documents(documents.where(cached), used, documents.where(~cached)), f"{root}/documents"))
    new = synced.where("fetched").drop("fetched")
    movie_checks = docs.validate_movie_docs(new.where("entity_type = 'movie'").select(
        F.col("cache_key").alias("movie_id"), F.lit(as_of).cast("timestamp_ntz").alias("fetched_at"), "doc"))
    user_checks = docs.validate_user_docs(new.where("entity_type = 'user'").select(F.col("cache_key").alias("doc_key"), "doc"))
    write_version(movie_checks.unionByName(user_checks), f"{root}/quality_records", fmt="json")
    return synced.select("entity_type", "cache_key", "doc", "fetched")


def strict_document_gate(spark: SparkSession, data_dir: str, as_of: str = "2026-03-02", out_dir: str | None = None) -> DataFrame:
    """Strict check of all metadata documents: flawless ones are admitted, the others go to quarantine."""
    root = out_dir or work_path(spark, "document_gate", run_id())
    flags = ["is_valid", "strict_valid"]
    films = docs.strict_movie_checks(read_table(spark, data_dir, "movie_docs"), as_of).select(
        F.lit("movie").alias("entity_type"), F.col("movie_id").alias("entity_id"), "doc", *flags)
    people = read_table(spark, data_dir, "user_docs")
    users = docs.validate_user_docs(people, "doc").select(
        "entity_type", "entity_id", "doc", "is_valid", (F.col("is_valid") & (F.size("warnings") == 0)).alias("strict_valid"))
    checked = cut_lineage(films.unionByName(users))
    for name, part in (("admitted", F.col("strict_valid")), ("quarantine", ~F.col("strict_valid"))):
        write_version(checked.where(part), f"{root}/{name}")
    return checked.drop("doc")
