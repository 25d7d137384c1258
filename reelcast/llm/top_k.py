"""Exact inner-product search on a bit-sliced index.

Vector components are quantised to integers and stored as bit slices: for each
dimension and binary digit, one bitmap over the rows of a block. A query's
scores for all rows of a block are then added up at once with bitmap arithmetic
(carry-save adders), and the best rows are read off from the most significant
slice of the sum downward. Rows that tie at the boundary are ordered by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.session import cut_lineage

BLOCK_ROWS = 16_384
# Stands for a null vec_id inside the index; the largest number, so that it loses ties.
NO_ID = 2**63 - 1
QUERY_ROWS = 16_384


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null unless all are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def _pack(bits: np.ndarray) -> np.ndarray:
    """Bitmaps of 64-bit words from rows of booleans (the last axis)."""
    spare = -bits.shape[-1] % 64
    padded = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, spare)])
    return np.ascontiguousarray(np.packbits(padded, axis=-1, bitorder="little")).view(np.uint64)


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bit slices of up to ``BLOCK_ROWS`` vectors of equal length."""
    held: dict[int, list] = {}

    def block(rows: list) -> pa.RecordBatch:
        ids = np.array([r[:2] for r in rows], dtype=np.int64)
        values = np.array([r[2] for r in rows], dtype=np.int64).T
        least = values.min(axis=1)
        digits = max(1, int((values - least[:, None]).max()).bit_length())
        slices = np.stack([_pack(((values - least[:, None]) >> k) & 1 == 1) for k in range(digits)], axis=1)
        return pa.RecordBatch.from_arrays(
            [pa.array([len(least)]), pa.array([digits]), *(pa.array([x.tobytes()], pa.binary()) for x in (ids, least, slices))],
            ["dims", "digits", "ids", "least", "slices"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            rows = held.setdefault(len(row[2]), [])
            rows.append(row)
            if len(rows) == BLOCK_ROWS:
                yield block(held.pop(len(row[2])))
    for rows in held.values():
        yield block(rows)


def add_slices(levels: list[list[np.ndarray]]) -> list[np.ndarray | None]:
    """Sum of bitmaps, ``levels[k]`` counting 2**k each: one bitmap for every binary digit."""
    out, k = [], 0
    while k < len(levels):
        level = levels[k]
        while len(level) > 1:
            if k + 1 == len(levels):
                levels.append([])
            a, b = level.pop(), level.pop()
            both = a ^ b
            if level:
                c = level.pop()
                levels[k + 1].append((a & b) | (both & c))
                both = both ^ c
            else:
                levels[k + 1].append(a & b)
            level.insert(0, both)
        out.append(level[0] if level else None)
        k += 1
    return out


def best_rows(total: list[np.ndarray | None], among: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the rows surely among the ``k`` highest, and of those that tie for the places left."""
    sure = np.zeros_like(among)
    for digit in reversed(total):
        upper = among & digit if digit is not None else np.zeros_like(among)
        n = int(np.bitwise_count(sure | upper).sum())
        if n > k:
            among = upper
        else:
            sure, among = sure | upper, among & ~upper
            if n == k:
                return sure, np.zeros_like(among)
    return sure, among


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _search(queries: dict[int, tuple[np.ndarray, np.ndarray]], k: int):
    """The ``k`` best rows of each block for every query; queries by vector length."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, digits, ids, least, slices in zip(*(c.to_pylist() for c in batch.columns)):
                ids, least = np.frombuffer(ids, np.int64).reshape(-1, 2), np.frombuffer(least, np.int64)
                slices = np.frombuffer(slices, np.uint64).reshape(dims, digits, -1)
                valid, flipped, found = _pack(np.ones(len(ids), dtype=bool)), ~slices, []
                for (row, query_id), query in zip(*queries.get(dims, ([], []))):
                    levels: list[list[np.ndarray]] = [[] for _ in range(digits)]
                    for d in np.flatnonzero(query).tolist():
                        weight, used = abs(int(query[d])), (slices if query[d] > 0 else flipped)[d]
                        levels += [[] for _ in range(digits + weight.bit_length() - 1 - len(levels))]
                        for shift in range(weight.bit_length()):
                            if weight >> shift & 1:
                                for digit in range(digits):
                                    levels[shift + digit].append(used[digit])
                    total = add_slices(levels)
                    # a flipped slice counts 2**digits - 1 - x for x
                    base = int(query @ least) + int(query[query < 0].sum()) * ((1 << digits) - 1)
                    own = _pack(ids[:, 0] == row)
                    sure, tied = best_rows(total, valid & ~own, k)
                    best, ties = _rows(sure), _rows(tied)
                    best = np.r_[best, ties[np.argsort(ids[ties, 1], kind="stable")][: k - len(best)]]
                    for at in best.tolist():
                        score = sum(int(bits[at >> 6] >> np.uint64(at & 63)) % 2 << n for n, bits in enumerate(total) if bits is not None)
                        found.append((row, query_id, int(ids[at, 1]), score + base))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 4)], ["row", "query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest inner products of each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which ``is_query``
    holds are compared with every other row of equal length, in groups of about
    ``QUERY_ROWS`` queries. Ties go to the smaller ``vec_id``. Vectors that are
    null, empty, or hold null or non-finite components take no part. A repeated
    row is a row of its own, and finds its copies. A row without ``vec_id`` is
    found like any other and comes last among ties.
    """
    spark = vectors.sparkSession
    ids = F.coalesce(F.col("vec_id").cast("long"), F.lit(NO_ID))
    rows = cut_lineage(vectors.select(ids.alias("vec_id"), quantised(F.col("embedding")).alias("v"), is_query.alias("q"))
                       .where("v is not null").select(F.monotonically_increasing_id().alias("row"), "*"))
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("q")).first()
    blocks = cut_lineage(rows.select("row", "vec_id", "v").repartition(-(-total // BLOCK_ROWS) or 1).mapInArrow(
        _index_blocks, "dims long, digits long, ids binary, least binary, slices binary"))
    blocks = blocks.repartition(max(blocks.count(), 1))
    groups, found = -(-asked // QUERY_ROWS), None
    for group in range(groups):
        part = rows.where("q").where(F.pmod(F.xxhash64("row"), F.lit(groups)) == group).collect()
        queries = {}
        for dims in {len(r.v) for r in part}:
            own = [r for r in part if len(r.v) == dims]
            queries[dims] = ([(r.row, r.vec_id) for r in own], np.array([r.v for r in own], dtype=np.int64))
        best = cut_lineage(blocks.mapInArrow(_search(queries, k), "row long, query_id long, vec_id long, score long"))
        found = best if found is None else found.union(best)
    if found is None:
        found = spark.createDataFrame([], "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.nullif("query_id", F.lit(NO_ID)).alias("query_id"), "rank", F.nullif("vec_id", F.lit(NO_ID)).alias("vec_id"), "score")
