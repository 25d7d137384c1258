"""File sources beyond the declared input tables: interaction tables, bronze
folders, tolerant scans, JSON-lines logs and keyed JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcast.operators.events import plausible_time
from reelcast.session import cut_lineage

BRONZE_SCHEMAS = {
    "watch": "msg_offset long, ts timestamp_ntz, user_id string, movie_id string, minute int, event_date date",
    "rating": "msg_offset long, ts timestamp_ntz, user_id string, movie_id string, rating int, event_date date",
    "request": ("msg_offset long, ts timestamp_ntz, user_id string, status int, response_ms int, "
                "result_raw string, event_date date"),
}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """An interactions table; a missing path is an error."""
    if not _exists(spark, path):
        raise FileNotFoundError(f"no interactions table at {path}")
    return spark.read.parquet(path)


def scan_bronze(spark: SparkSession, bronze_dir: str, kind: str) -> DataFrame:
    """All files of one bronze kind (``<kind>_events``, partitioned by date).

    Watches are required; absent ratings or requests give an empty table of
    the right type.
    """
    path = f"{bronze_dir.rstrip('/')}/{kind}_events"
    schema = BRONZE_SCHEMAS[kind]
    if not _exists(spark, path):
        if kind == "watch":
            raise FileNotFoundError(f"no watch events under {bronze_dir}")
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def scan_tolerant(spark: SparkSession, path: str, ts_col: str = "ts",
                  schema: T.StructType | str | None = None) -> tuple[DataFrame, object]:
    """Read Parquet files skipping unreadable ones and implausible times.

    Returns the rows and a Spark ``Observation`` that, once the rows have
    been consumed, holds the count of rows dropped for their time.
    """
    from pyspark.sql import Observation

    reader = spark.read.option("ignoreCorruptFiles", "true")
    if schema is not None:
        reader = reader.schema(schema)
    raw = reader.parquet(path)
    obs = Observation("tolerant_scan")
    observed = raw.observe(obs, F.count_if(~F.coalesce(plausible_time(F.col(ts_col)), F.lit(False)))
                           .alias("dropped_rows"), F.count(F.lit(1)).alias("read_rows"))
    return observed.where(plausible_time(F.col(ts_col))), obs


def scan_health(spark: SparkSession, folder: str, schema: T.StructType | str, ts_col: str = "ts") -> DataFrame:
    """Health of every Parquet file below ``folder``: ``(path, readable, rows_kept, rows_dropped)``.

    Unreadable files are skipped and never stop the scan. Rows without a
    plausible time are dropped and counted. A file that gives no row counts as
    readable only if it ends like a Parquet file; just those files are opened
    again, by name.
    """
    def files(paths) -> DataFrame:
        return spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(paths)

    kept = F.coalesce(plausible_time(F.col(ts_col)), F.lit(False))
    read = (spark.read.schema(schema).option("ignoreCorruptFiles", "true").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(folder)
            .groupBy(F.col("_metadata.file_path").alias("path"))
            .agg(F.count_if(kept).alias("rows_kept"), F.count_if(~kept).alias("rows_dropped")))
    found = cut_lineage(files(folder).select(F.col("_metadata.file_path").alias("path")).join(read, "path", "left"))
    silent = [r.path for r in found.where("rows_kept is null").select("path").collect()]  # damaged or empty files only
    if silent:
        whole = files(silent).select(F.col("_metadata.file_path").alias("path"), (F.substring("content", -4, 4) == F.lit(b"PAR1")).alias("whole"))
        found = found.join(whole, "path", "left")
    else:
        found = found.withColumn("whole", F.lit(True))
    none = F.lit(0).cast("long")
    return found.select("path", (F.col("rows_kept").isNotNull() | F.col("whole")).alias("readable"),
                        F.coalesce("rows_kept", none).alias("rows_kept"), F.coalesce("rows_dropped", none).alias("rows_dropped"))


def scan_health_by_date(spark: SparkSession, folder: str, schema: T.StructType | str, ts_col: str = "ts") -> DataFrame:
    """``scan_health`` per ``event_date`` folder; fails if no row at all is kept."""
    day = F.to_date(F.regexp_extract("path", "/event_date=([^/]+)/", 1))
    days = cut_lineage(scan_health(spark, folder, schema, ts_col).groupBy(day.alias("event_date")).agg(
        F.count(F.lit(1)).alias("files"), F.count_if(~F.col("readable")).alias("skipped_files"),
        F.sum("rows_kept").alias("rows_kept"), F.sum("rows_dropped").alias("rows_dropped")))
    if not days.agg(F.sum("rows_kept")).first()[0]:
        raise ValueError(f"no readable row with a plausible time below {folder}")
    return days


def read_json_log(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """An append-only JSON-lines log, malformed lines dropped."""
    return spark.read.schema(schema).option("mode", "DROPMALFORMED").json(path)


def read_keyed_json(spark: SparkSession, path: str, key_name: str = "movie_id",
                    keep_users: bool = False) -> DataFrame:
    """A cache file holding one JSON object ``{key: document}`` -> one row per key.

    The file is a single JSON object, so each file is one record; keys
    starting with ``user_`` are dropped unless ``keep_users``.
    """
    whole = spark.read.text(path, wholetext=True)
    entries = whole.select(F.explode(F.from_json("value", "map<string,string>")).alias(key_name, "doc"))
    if not keep_users:
        entries = entries.where(~F.col(key_name).startswith("user_"))
    return entries
