"""Declared schemas of the raw inputs and a reader for them.

Every input is read with its declared schema, so a missing or retyped column
fails at planning time rather than half-way through a job, and Parquet column
pruning and filter pushdown apply. Times are wall-clock UTC without zone
(``TIMESTAMP_NTZ``), as the sources write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    # the event stream as delivered: one raw text line per message
    "log_lines": T.StructType([
        T.StructField("msg_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("arrived_at", TS),
        T.StructField("value", T.StringType()),
    ]),
    # cached metadata documents keyed by movie id / "user_<id>"
    "movie_docs": T.StructType([
        T.StructField("movie_id", T.StringType()),
        T.StructField("fetched_at", TS),
        T.StructField("doc", T.StringType()),
    ]),
    "user_docs": T.StructType([
        T.StructField("doc_key", T.StringType()),
        T.StructField("fetched_at", TS),
        T.StructField("doc", T.StringType()),
    ]),
    # prediction log: one record per served list
    "served_lists": T.StructType([
        T.StructField("request_id", T.StringType()),
        T.StructField("ts", TS),
        T.StructField("user_id", T.StringType()),
        T.StructField("topk", T.ArrayType(T.StructType([
            T.StructField("item_id", T.StringType()),
            T.StructField("score", T.DoubleType()),
        ]))),
        T.StructField("latency_ms", T.IntegerType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("pipeline_git_commit", T.StringType()),
    ]),
    "model_cards": T.StructType([
        T.StructField("model_version", T.StringType()),
        T.StructField("created_at", TS),
        T.StructField("training_commit", T.StringType()),
        T.StructField("training_data_manifest", T.StringType()),
        T.StructField("metrics_offline", T.StringType()),
        T.StructField("hyperparams", T.StringType()),
        T.StructField("artifact_hash", T.StringType()),
    ]),
    # A/B experiment log: served lists (event_type null) and feedback rows
    "ab_log": T.StructType([
        T.StructField("timestamp", TS),
        T.StructField("event_type", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("n_requested", T.IntegerType()),
        T.StructField("n_returned", T.IntegerType()),
        T.StructField("response_time_ms", T.DoubleType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("recommendations", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("rating", T.DoubleType()),
    ]),
    "impressions": T.StructType([
        T.StructField("timestamp", TS),
        T.StructField("event_type", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("session_id", T.StringType()),
    ]),
    "responses": T.StructType([
        T.StructField("timestamp", TS),
        T.StructField("event_type", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("interaction_type", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("watch_duration_minutes", T.DoubleType()),
        T.StructField("rating_value", T.DoubleType()),
    ]),
    "viewings": T.StructType([
        T.StructField("timestamp", TS),
        T.StructField("event_type", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("movie_id", T.StringType()),
        T.StructField("watch_duration_minutes", T.DoubleType()),
    ]),
    "rec_requests": T.StructType([
        T.StructField("req_id", T.LongType()),
        T.StructField("ts", TS),
        T.StructField("raw_user_id", T.StringType()),
        T.StructField("raw_n", T.StringType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("host", T.StringType()),
    ]),
    "health_probes": T.StructType([
        T.StructField("probe_id", T.LongType()),
        T.StructField("ts", TS),
        T.StructField("target", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body_status", T.StringType()),
        T.StructField("model_loaded", T.BooleanType()),
        T.StructField("response_ms", T.DoubleType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def newest_files(spark: SparkSession, folder: str, pattern: str, n: int) -> list[str]:
    """Paths of the ``n`` files in ``folder`` whose names match ``pattern``,
    newest first by name (names carry their write time). A matching folder
    counts as the part files in it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    glob = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}")
    fs = glob.getFileSystem(conf)
    statuses = fs.globStatus(glob) or []
    names = []
    for status in statuses:
        found = fs.listFiles(status.getPath(), True)
        while found.hasNext():
            path = found.next().getPath()
            if not path.getName().startswith(("_", ".")):
                names.append(path.toString())
    return sorted(names, reverse=True)[:n]


def read_newest(spark: SparkSession, folder: str, table: str, n: int = 10000) -> DataFrame:
    """Read only the newest ``n`` files of ``table`` in ``folder``."""
    paths = newest_files(spark, folder, f"{table}*.parquet", n)
    if not paths:
        raise FileNotFoundError(f"no {table} files in {folder}")
    return spark.read.schema(SCHEMAS[table]).parquet(*paths)
