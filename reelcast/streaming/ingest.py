"""Continuous ingest: stream lines -> typed bronze tables, restartable.

The source is any streaming DataFrame with ``msg_offset`` and ``value``
(a Kafka topic cast to text, or files landing in a folder). Accepted events
are appended to a Parquet table partitioned by event type and event date;
rejected lines go to a quarantine table. Both sinks keep their progress in a
checkpoint folder, so a restarted query resumes where it stopped and the
file sink's commit log keeps each micro-batch from being written twice.
Late lines need no special handling: they are filed under their own event
date whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelcast.operators.events import EVENT_COLUMNS, classify_lines
from reelcast.sources.tables import SCHEMAS


def file_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` landing in ``folder``, as files
    ``<table>*.parquet`` or as part files in folders of such names."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def kafka_stream(spark: SparkSession, servers: str, topic: str, max_offsets_per_trigger: int = 5000) -> DataFrame:
    """Stream a Kafka topic as (msg_offset, value); needs the Kafka connector on the classpath."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("maxOffsetsPerTrigger", max_offsets_per_trigger).load())
    return raw.select(F.col("offset").alias("msg_offset"), F.col("value").cast("string").alias("value"))


def start_ingest(lines: DataFrame, bronze_dir: str, rejects_dir: str, checkpoint_dir: str,
                 available_now: bool = True, processing_time: str = "30 seconds") -> list[StreamingQuery]:
    """Start the two sink queries (events and rejects) over one parsed stream."""
    parsed = classify_lines(lines.select("msg_offset", "value"))
    events = (parsed.where(F.col("reason").isNull())
              .select(*EVENT_COLUMNS)
              .withColumn("event_date", F.to_date("ts")))
    rejects = parsed.where(F.col("reason").isNotNull()).select("msg_offset", "reason", "value")

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)

    q1 = trig(events.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{checkpoint_dir}/events")
              .partitionBy("event_type", "event_date")).start(bronze_dir)
    q2 = trig(rejects.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{checkpoint_dir}/rejects")).start(rejects_dir)
    return [q1, q2]


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The ingested events with their partition columns."""
    df = spark.read.parquet(bronze_dir)
    return df.select("msg_offset", "event_type", "event_date", "ts", "user_id", "movie_id", "minute",
                     "rating", "status", "response_ms", "result_raw")
