"""Ordering operators: distributed global rank, per-key top-n, splits, indexes.

A global rank over a plain ``Window.orderBy`` would pull every row into one
task. ``global_rank`` instead range-partitions and sorts the rows (one
shuffle), stores each row with its sorted partition number and position in
the shared checkpoint folder, counts each partition, and adds each
partition's starting offset to the row's position inside it. Only the
per-partition counts (one row per partition) are combined in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.operators.common import attach_scalars
from reelcast.session import cut_lineage


def global_rank(df: DataFrame, order_cols: list[Column | str] | None, rank_col: str = "rank0") -> DataFrame:
    """Add a 0-based position of each row in the total order ``order_cols``.

    ``order_cols`` must order the rows completely (break every tie); with
    ``None`` the rows are numbered densely in no particular order, without a
    sort. The sort runs once; each row's sorted partition and position are
    stored with it, so the result never depends on how the table is later
    partitioned.
    """
    source = df if order_cols is None else df.orderBy(*order_cols)
    tagged = cut_lineage(source.select(
        "*", F.spark_partition_id().alias("_rk_pid"), F.monotonically_increasing_id().alias("_rk_mid")))
    counts = tagged.groupBy("_rk_pid").agg(F.count(F.lit(1)).alias("_rk_cnt"), F.min("_rk_mid").alias("_rk_first"))
    # one row per sorted partition: a tiny ordered running sum
    w = Window.orderBy("_rk_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_rk_pid", "_rk_first", F.coalesce(F.sum("_rk_cnt").over(w), F.lit(0)).alias("_rk_off"))
    out = tagged.join(F.broadcast(offsets), "_rk_pid")
    return out.select(*df.columns, (F.col("_rk_off") + F.col("_rk_mid") - F.col("_rk_first")).alias(rank_col))


def top_n_per_key(df: DataFrame, key: str | list[str], order_cols: list[Column], n: int,
                  rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each key by ``order_cols`` (a top-n window)."""
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def temporal_split(df: DataFrame, test_size: float = 0.2,
                   order_cols: tuple[str, ...] = ("timestamp", "user_id", "movie_id")) -> DataFrame:
    """Label the earliest floor(n (1 - test_size)) rows 'train', the rest 'test'."""
    ranked = global_rank(df, list(order_cols), "_rank")
    cut = ranked.agg(F.floor(F.count(F.lit(1)) * (1.0 - test_size)).alias("_cut"))
    out = attach_scalars(ranked, cut)
    return out.select(*df.columns,
                      F.when(F.col("_rank") < F.col("_cut"), "train").otherwise("test").alias("split"))


def random_split(df: DataFrame, test_size: float = 0.2, seed: int = 42,
                 key_cols: tuple[str, ...] = ("user_id", "movie_id")) -> DataFrame:
    """Exact-size seeded split: order rows by MD5(seed | key) and cut as above."""
    h = F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") for c in key_cols]))
    keyed = df.withColumn("_h", h)
    ranked = global_rank(keyed, ["_h", *key_cols], "_rank")
    cut = ranked.agg(F.floor(F.count(F.lit(1)) * (1.0 - test_size)).alias("_cut"))
    out = attach_scalars(ranked, cut)
    return out.select(*df.columns,
                      F.when(F.col("_rank") < F.col("_cut"), "train").otherwise("test").alias("split"))


def dense_index(ids: DataFrame, id_col: str, order_cols: list[Column | str], idx_col: str = "idx") -> DataFrame:
    """Dense 0-based integer index of distinct ids in the given order."""
    return global_rank(ids, order_cols, "_r").select(
        *[c for c in ids.columns], F.col("_r").cast("int").alias(idx_col))


def exact_median(values: DataFrame, col: str) -> DataFrame:
    """One row: the exact median of ``col`` (mean of the two middle values
    when the count is even; null without values).

    Built on the distributed rank, so no task has to hold every distinct
    value, as an in-memory percentile buffer would for continuous data.
    """
    present = values.select(F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # a row id breaks ties, so a value repeated very often still spreads over
    # several sorted partitions; the median does not depend on that order
    present = present.withColumn("_tie", F.monotonically_increasing_id())
    ranked = global_rank(present, ["_v", "_tie"], "_r")
    n = ranked.agg(F.count(F.lit(1)).alias("_n"))
    lo, hi = F.floor((F.col("_n") - 1) / 2), F.ceil((F.col("_n") - 1) / 2)
    middle = attach_scalars(ranked, n).where((F.col("_r") == lo) | (F.col("_r") == hi))
    return middle.agg(F.avg("_v").alias("median"))
