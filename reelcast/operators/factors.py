"""Latent factors by alternating least squares, for many users and movies with few ratings each.

Ratings travel in blocks with the vectors of their other side, so that one shuffle by
user or by movie brings together all that a new vector depends on. A side with
fewer ratings than factors is solved in the space of its ratings, which gives the
same vector and costs next to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from reelcast.session import cut_lineage

BUCKET_ROWS = 10_000
# Ratings of one task: about 12 MB of vectors with a hundred factors each.
PARTITION_ROWS = 30_000


def first_vectors(ids: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """Unit vectors in random directions, which depend on the id and the seed alone."""
    x = ids.astype(np.uint64)[:, None] * np.uint64(rank) + np.arange(rank, dtype=np.uint64)
    x = (x + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    radius, angle = ((x >> np.uint64(32)) + np.uint64(1)) / 2.0**32, (x & np.uint64(0xFFFFFFFF)) / 2.0**32
    normal = np.sqrt(-2 * np.log(radius)) * np.cos(2 * np.pi * angle)
    return normal / np.maximum(np.linalg.norm(normal, axis=1, keepdims=True), 1e-12)


def least_squares(vectors: np.ndarray, targets: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """One vector for each run of ``sizes`` rows, fitted to its targets.

    The squared length of a vector is weighed by ``penalty`` times its number of rows.
    """
    rank, begin = vectors.shape[1], np.cumsum(sizes) - sizes
    found = np.empty((len(sizes), rank), dtype=np.float32)
    for n in np.unique(sizes).tolist():
        own = np.flatnonzero(sizes == n)
        step = max(1, BUCKET_ROWS // n)
        for at in (own[k: k + step] for k in range(0, len(own), step)):
            rows = begin[at][:, None] + np.arange(n)
            y = targets[rows][:, :, None]
            if n < rank:
                q = vectors[rows].astype(np.float64)
                weights = np.linalg.solve(q @ q.transpose(0, 2, 1) + penalty * n * np.eye(n), y)
                found[at] = (q.transpose(0, 2, 1) @ weights)[:, :, 0]
                continue
            square, right = np.zeros((len(at), rank, rank)), np.zeros((len(at), rank, 1))
            for k in range(0, n, BUCKET_ROWS):
                q = vectors[rows[:, k: k + BUCKET_ROWS]].astype(np.float64)
                square += q.transpose(0, 2, 1) @ q
                right += q.transpose(0, 2, 1) @ y[:, k: k + BUCKET_ROWS]
            found[at] = np.linalg.solve(square + penalty * n * np.eye(rank), right)[:, :, 0]
    return found


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The numbers packed in a binary column, one row after the other."""
    return np.frombuffer(b"".join(value.as_buffer() for value in column), dtype)


def _lists(vectors: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, vectors.size + 1, vectors.shape[1], dtype=np.int32), vectors.ravel().astype(np.float64))


def _blocks(key: np.ndarray, other: np.ndarray, left: np.ndarray, at: np.ndarray, found: np.ndarray, parts: int) -> pa.RecordBatch:
    """Ratings packed by the partition that refits ``other``; a vector goes to each partition once."""
    home = other % parts
    order = np.argsort(home, kind="stable")
    edges, rows = np.searchsorted(home[order], np.arange(parts + 1)), []
    for part in np.flatnonzero(np.diff(edges)).tolist():
        own = order[edges[part]: edges[part + 1]]
        sent, place = np.unique(at[own], return_inverse=True)
        rows.append((part, other[own].tobytes(), key[own].tobytes(), left[own].tobytes(), place.astype(np.int32).tobytes(), found[sent].tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 5)],
                                      ["part", "key", "other", "left", "place", "vectors"])


def _refit(rank: int, penalty: float, seed: int, parts: int, last: bool):
    """New vectors for partitions that hold all ratings of a ``key``: for the ratings' next partitions, or as a table (``last``)."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        if "vectors" in table.column_names:
            key, other, left, place = (_joined(table[c], t) for c, t in
                                       (("key", np.int32), ("other", np.int32), ("left", np.float64), ("place", np.int32)))
            given = _joined(table["vectors"], np.float32).reshape(-1, rank)
            rows, sent = (pc.binary_length(table[c]).to_numpy().astype(np.int64) // size for c, size in (("key", 4), ("vectors", 4 * rank)))
            given = given[place + np.repeat(np.cumsum(sent) - sent, rows)]
        else:
            key, other, left = (table[c].to_numpy() for c in ("key", "other", "left"))
            given = first_vectors(other, rank, seed)
        order = np.argsort(key, kind="stable")
        own, at, sizes = np.unique(key, return_inverse=True, return_counts=True)
        found = least_squares(given[order], left[order], sizes, penalty)
        if last:
            vectors = pa.array([v.tobytes() for v in found], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(own), vectors, _lists(found)], ["id", "vector", "factors"])
        else:
            yield _blocks(key, other, left, at, found, parts)

    return fit


def _multiplied(rank: int, penalty: float):
    """New user vectors, on the first fitted row of each user, and every row's product of vectors."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        ids, left = table["uidx"].to_numpy(), table["left"].to_numpy()
        given = _joined(table["vector"], np.float32).reshape(-1, rank)
        fitted = np.flatnonzero(table["left"].is_valid().to_numpy())
        order = fitted[np.argsort(ids[fitted], kind="stable")]
        own, begin, sizes = np.unique(ids[order], return_index=True, return_counts=True)
        found = least_squares(given[order], left[order], sizes, penalty)
        at = np.searchsorted(own, ids)
        known = np.flatnonzero(np.append(own, -1)[at] == ids)
        products, first = np.zeros(len(ids)), np.full(len(ids), -1)
        for rows in (known[k: k + BUCKET_ROWS] for k in range(0, len(known), BUCKET_ROWS)):
            products[rows] = np.einsum("ij,ij->i", given[rows].astype(np.float64), found[at[rows]].astype(np.float64))
        first[order[begin]] = np.arange(len(own))
        unknown = np.ones(len(ids), dtype=bool)
        unknown[known] = False
        table = table.drop_columns(["vector"]).append_column("interaction", pa.array(products, mask=unknown))
        for k in range(0, len(ids), BUCKET_ROWS):
            some = first[k: k + BUCKET_ROWS]
            factors = _lists(found[some[some >= 0]]).take(pa.array(np.cumsum(some >= 0) - 1, mask=some < 0))
            yield from table.slice(k, BUCKET_ROWS).append_column("factors", factors).combine_chunks().to_batches()

    return fit


def fit_products(ratings: DataFrame, rank: int, iterations: int, penalty: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """``ratings`` with the products of the fitted vectors, and the movies' vectors ``(id, factors)``.

    ``ratings`` has the columns ``uidx``, ``iidx`` (whole numbers from 0) and ``left``, which the
    products come near; it is read more than once. Rows where ``left`` is null are not fitted.
    The first result keeps all columns and adds the product as ``interaction`` and, on one fitted
    row of each user, the user's vector as ``factors``; rows whose user or movie has no
    fitted row are left out. Each iteration refits the movies, then the users. The ratings of one user or movie meet in one task, at four bytes for each factor.
    """
    ratings = ratings.withColumns({"uidx": F.col("uidx").cast("int"), "iidx": F.col("iidx").cast("int"), "left": F.col("left").cast("double")})
    parts = max(1, -(-ratings.count() // PARTITION_ROWS))
    blocks = "part int, key binary, other binary, left binary, place binary, vectors binary"

    rows = ratings.where("left is not null").select(F.col("iidx").alias("key"), F.col("uidx").alias("other"), "left").repartition(parts, "key")
    for _ in range(2 * (iterations - 1)):
        rows = rows.mapInArrow(_refit(rank, penalty, seed, parts, last=False), blocks).repartitionById(parts, "part")
    movies = cut_lineage(rows.mapInArrow(_refit(rank, penalty, seed, parts, last=True), "id int, vector binary, factors array<double>"))

    paired = ratings.join(movies.select(F.col("id").alias("iidx"), "vector"), "iidx").select(*ratings.columns, "vector")
    schema = StructType(ratings.schema.fields + [StructField("interaction", DoubleType()), StructField("factors", ArrayType(DoubleType()))])
    done = cut_lineage(paired.repartition(parts, "uidx").mapInArrow(_multiplied(rank, penalty), schema))
    return done.where("interaction is not null"), movies.drop("vector")


def fit_factors(ratings: DataFrame, rank: int, iterations: int, penalty: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """User and movie vectors ``(id, factors)`` whose products come near ``left``, see ``fit_products``."""
    rows, movies = fit_products(ratings.select("uidx", "iidx", "left"), rank, iterations, penalty, seed)
    return rows.where("factors is not null").select(F.col("uidx").alias("id"), "factors"), movies
