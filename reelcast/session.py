"""Spark session helpers: sensible defaults, the shared work folder, lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock times, adaptive execution with
# skew splitting (one account produces a large share of the stream) and
# Arrow transfer for the few vectorised Python steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # A union of identically partitioned inputs may otherwise zip partitions
    # whose counts adaptive execution has coalesced differently.
    "spark.sql.unionOutputPartitioning": "false",
}

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app_name: str = "reelcast",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults.

    On a cluster, pass the cluster master and leave ``spark.checkpoint.dir``
    to the cluster configuration; a local session without one gets a fresh
    private folder so that checkpoints work in tests.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found.rsplit("/", 1)[0] if _is_generated_leaf(found) else found
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    return configured or None


def _is_generated_leaf(path: str) -> bool:
    leaf = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(leaf)
        return True
    except ValueError:
        return False


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder; create a private one only when
    the session runs locally and names none (tests, laptops)."""
    found = checkpoint_dir(spark)
    sc = spark.sparkContext
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(local)
    return local


def run_id() -> str:
    """Unique, sortable id for one run's outputs."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder, ``<checkpoint dir>/reelcast/...``."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return "/".join([root, "reelcast", *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once as Parquet in the shared checkpoint folder and
    read it back.

    Used where a plan is consumed more than once and every use must see the
    same rows (global ranks, iterative fitting), and to keep lineage short
    when executors are lost. The files live in the cluster's shared folder,
    so any executor can re-read them; unlike ``DataFrame.checkpoint`` the
    re-read table claims no physical partitioning, so later joins plan their
    own exchanges. What was shuffled on the way is not needed again, so Spark
    frees that disk space as soon as the table is written.
    """
    spark = df.sparkSession
    path = work_path(spark, "materialized", run_id())
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(path)
