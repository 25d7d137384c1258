"""Writers for layer tables and reports.

Tables are versioned rather than overwritten in place: each write lands in a
new ``<table>/v=<run id>`` folder and readers take the newest complete
version. Replacing a table therefore never deletes files, concurrent readers
keep a consistent snapshot, and a failed write leaves the previous version
current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.session import cut_lineage, run_id

# Text exports keep full microsecond precision of wall-clock times.
MICRO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Raise this when a change to the parsing or cleaning rules changes stored
# derived tables; other code changes then reuse what is stored.
RULES_VERSION = 1


def write_version(df: DataFrame, table_dir: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None, **options) -> str:
    """Write ``df`` as a new version of ``table_dir``; return the version path."""
    path = f"{table_dir.rstrip('/')}/v={run_id()}"
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)
    return path


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete version of ``table_dir`` (None if none)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return None
    versions = sorted(
        (st.getPath().getName() for st in fs.listStatus(root)
         if st.isDirectory() and st.getPath().getName().startswith("v=")),
        reverse=True,
    )
    for name in versions:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{name}/_SUCCESS")):
            return f"{table_dir.rstrip('/')}/{name}"
    return None


def read_latest(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame:
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    return spark.read.format(fmt).load(path)


def append_rows(df: DataFrame, table_dir: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Append to an append-only table (bronze events, model cards)."""
    writer = df.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(table_dir)


def append_new_rows(df: DataFrame, table_dir: str, key: str, partition_by: list[str] | None = None) -> int:
    """Append the rows of a delivery whose ``key`` the table does not hold yet; return how many.

    A delivery given twice adds nothing the second time and leaves every file as
    it is. Stored keys are read only in the delivery's own range, so old files
    are skipped by their statistics. Rows that share a key within one delivery
    are all kept; rows without a key cannot be recognised and are always new.
    """
    spark = df.sparkSession
    delivery = cut_lineage(df)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_dir)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        first, last = delivery.agg(F.min(key), F.max(key)).first()
        stored = spark.read.schema(df.schema).parquet(table_dir).where(F.col(key).between(first, last)).select(key)
        delivery = cut_lineage(delivery.join(stored, key, "left_anti").select(*df.columns))
    added = delivery.count()
    if added:
        append_rows(delivery, table_dir, partition_by=partition_by)
    return added


def code_version() -> str:
    """Hash of this package's source, which names the code that trained a model."""
    import hashlib
    from pathlib import Path

    digest = hashlib.sha1()
    for path in sorted(Path(__file__).resolve().parents[1].rglob("*.py")):
        digest.update(path.read_bytes())
    return digest.hexdigest()


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Identity of input files (names, sizes, modification times) and of
    ``RULES_VERSION``, hashed. Any rewrite or added file gives a new key, so
    derived tables keyed by it follow their input.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    parts.append(f"rules {RULES_VERSION}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:20]


def derived_table(spark: SparkSession, table_dir: str, build) -> DataFrame:
    """Newest complete version of a derived table, building it first if none.

    ``table_dir`` must encode everything the table depends on (see
    ``input_fingerprint``); ``build`` returns the DataFrame to write. Writers
    racing on the same key each write their own version; readers take the
    newest complete one.
    """
    path = latest_version(spark, table_dir)
    if path is None:
        path = write_version(build(), table_dir)
    return spark.read.parquet(path)
