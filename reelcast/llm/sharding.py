"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring has 65,536 arcs. Every row hashes to an arc and every shard owns many
points of the ring; an arc's rows go to the shard of the next point clockwise,
or, where that shard is full, to the next one that has room. Only the sizes of
the arcs, a table of fixed length, are placed on Spark's driver; rows are
numbered within their arc in parallel.
"""

from __future__ import annotations

import heapq
import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcast.session import cut_lineage

ARCS = 65_536
ROW_BYTES = 16


def place_arcs(sizes: dict[int, int], shards: int, points: int = 64, slack: float = 0.001) -> dict[int, int]:
    """Shard of each arc, given the bytes it holds.

    No shard takes more than ``1 + slack`` times the mean, large arcs first. An
    arc that fits nowhere (one row larger than all room left) goes to the
    emptiest shard.
    """
    ring = sorted((zlib.crc32(f"{shard}/{point}".encode()) % ARCS, shard)
                  for shard in range(shards) for point in range(points))
    limit = (1 + slack) * sum(sizes.values()) / shards
    starts, at = [0] * ARCS, 0
    for arc in range(ARCS):
        while at < len(ring) and ring[at][0] < arc:
            at += 1
        starts[arc] = at % len(ring)
    load, placed = [0] * shards, {}
    for arc in sorted(sizes, key=lambda a: (-sizes[a], a)):
        tried: set[int] = set()
        at = starts[arc]
        for step in range(len(ring)):
            shard = ring[(at + step) % len(ring)][1]
            if shard not in tried and load[shard] + sizes[arc] <= limit:
                break
            tried.add(shard)
            if len(tried) == shards:
                shard = heapq.nsmallest(1, range(shards), key=load.__getitem__)[0]
                break
        load[shard] += sizes[arc]
        placed[arc] = shard
    return placed


def shard_documents(documents: DataFrame, shards: int = 40, points: int = 64, slack: float = 0.001) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``documents``.

    ``size`` is the text's UTF-8 bytes plus 16 for the row itself; a null text
    has none and a null checksum. ``slot`` counts each shard's rows from 0
    without gaps. Shards hold nearly equal bytes. Rows that agree in id and text
    are told apart by a running number and spread like any others, so one
    repeated row cannot fill a shard. An empty table gives an empty result;
    further columns are ignored.
    """
    rows = documents.select(
        F.col("doc_id"), (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    copies = rows.groupBy("doc_id", "size", "text_crc32").agg(F.count(F.lit(1)).alias("copies"))
    spot = F.xxhash64("doc_id", "size", "text_crc32", "copy")
    spread = cut_lineage(
        copies.select("doc_id", "size", "text_crc32", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("*", spot.alias("spot"), F.pmod(spot, F.lit(ARCS)).cast("int").alias("arc")))
    arcs = {r.arc: (r.bytes, r.rows) for r in
            spread.groupBy("arc").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()}
    placed = place_arcs({arc: size for arc, (size, _) in arcs.items()}, shards, points, slack)
    filled, homes = [0] * shards, []
    for arc, shard in sorted(placed.items()):
        homes.append((arc, shard, filled[shard]))
        filled[shard] += arcs[arc][1]
    spark = documents.sparkSession
    places = F.broadcast(spark.createDataFrame(homes, "arc int, shard int, first long"))  # at most ARCS rows
    number = F.row_number().over(Window.partitionBy("arc").orderBy("spot", "doc_id", "size", "text_crc32", "copy"))
    return spread.withColumn("number", number).join(places, "arc").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("number") - 1).alias("slot"))
