"""Small plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row), so the join
    output has the size of ``df``; the planner broadcasts the single row.
    """
    key = "_scalar_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key, "inner")
            .drop(key))


def per_arm_and_total(df: DataFrame, arm: str | F.Column, aggs: list, spine: list[str],
                      total_label: str = "all") -> DataFrame:
    """Aggregates per arm plus a grand-total row, in one aggregation.

    A ``rollup`` computes the per-arm groups and the total from a single pass
    over ``df`` (the input is not evaluated twice). Returns one row per label
    of ``spine`` (arms, then ``total_label``), with ``_total`` true on the
    total row; labels without rows get null aggregates.
    """
    arm_col = F.col(arm) if isinstance(arm, str) else arm
    rolled = (df.withColumn("_arm", arm_col).rollup("_arm").agg(*aggs, F.grouping("_arm").alias("_g"))
              .select(F.when(F.col("_g") == 1, F.lit(total_label)).otherwise(F.col("_arm")).alias("arm"),
                      (F.col("_g") == 1).alias("_total"), "*")
              .drop("_arm", "_g"))
    rolled = rolled.where(F.col("_total") | F.col("arm").isin(*[s for s in spine if s != total_label]))
    labels = df.sparkSession.createDataFrame([(s, s == total_label) for s in spine], "arm string, _total boolean")
    return labels.join(rolled, ["arm", "_total"], "left")
