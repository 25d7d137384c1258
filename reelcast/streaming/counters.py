"""Live per-arm request counters over the experiment log stream.

A streaming aggregation keyed by arm keeps totals, successes, latency and
list-size sums in the state store (one row per arm, so the state stays
tiny). Every micro-batch writes the complete current table as a new snapshot;
readers take the newest. A batch repeated after a crash writes a further
snapshot of the same number, so a restart needs no clean-up. A reset never touches the log: a new query with a
``since`` time and a fresh checkpoint simply ignores older records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelcast.session import run_id


def arm_counters(log: DataFrame, since: str | None = None) -> DataFrame:
    served = log.where(F.col("event_type").isNull() & F.col("model").isNotNull())
    if since is not None:
        served = served.where(F.col("timestamp") >= F.lit(since).cast("timestamp_ntz"))
    ok = F.coalesce(F.col("success"), F.lit(False))
    return served.groupBy("model").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.when(ok, 1).otherwise(0)).alias("successful"),
        F.sum(F.when(ok, F.col("response_time_ms"))).alias("latency_sum"),
        F.count(F.when(ok, F.col("response_time_ms"))).alias("latency_n"),
        F.sum(F.when(ok, F.col("n_returned"))).alias("returned_sum"),
        F.count(F.when(ok, F.col("n_returned"))).alias("returned_n"))


def finish(counters: DataFrame) -> DataFrame:
    """Derived columns of the counter table (rates and means)."""
    return counters.select(
        "model", F.col("total").cast("long"), F.col("successful").cast("long"),
        (F.col("total") - F.col("successful")).cast("long").alias("failed"),
        (F.col("successful") / F.col("total")).alias("success_rate"),
        (F.col("latency_sum") / F.col("latency_n")).alias("mean_latency_ms"),
        (F.col("returned_sum") / F.col("returned_n")).alias("mean_returned"))


def start_counters(log_stream: DataFrame, snapshot_dir: str, checkpoint_dir: str,
                   since: str | None = None, available_now: bool = True,
                   processing_time: str = "10 seconds") -> StreamingQuery:
    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("errorifexists").parquet(f"{snapshot_dir}/batch={batch_id:012d}-{run_id()}")

    writer = (arm_counters(log_stream, since).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(write_snapshot))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_counters(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The newest complete snapshot of the counters."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(snapshot_dir)
    fs = root.getFileSystem(conf)
    names = sorted((s.getPath().getName() for s in fs.listStatus(root)
                    if s.getPath().getName().startswith("batch=")), reverse=True)
    for name in names:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{snapshot_dir}/{name}/_SUCCESS")):
            return spark.read.parquet(f"{snapshot_dir}/{name}")
    raise FileNotFoundError(f"no counter snapshot under {snapshot_dir}")
