"""Jaccard self-join of documents over word shingles, by a token-group matrix.

Similar documents are put into groups, each group keeps the union of its
members' shingles, and a document is compared with the members of another
group only if enough of its shingles occur in that union.

1. Documents with equal shingle sets share one ``set_id``; all later work is
   on distinct sets.
2. Every shingle is counted over all distinct sets. A set of which fewer than
   three quarters occur elsewhere cannot be linked to anything and leaves.
3. The other sets are grouped: those sharing a minimum hash are compared with
   the most typical of them and join its group if they are linked. A large
   family of near copies thus costs one comparison per copy, not one per pair.
4. For pairs from different groups, the rarest shingles find candidates
   (prefix, length and position bounds), the group's shingle union bounds the
   overlap, and the members of qualifying groups are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.components import connected_components, small_side
from reelcast.llm.words import mix, shingle_sets, split_words
from reelcast.session import cut_lineage

GROUP_KEYS = 6
GROUP_MEMBERS = 256
# A slice of the shingle count holds about this many shingles, some 60 MB with its work space.
SLICE_SHINGLES = 2_000_000


def set_identity(shingles: np.ndarray) -> int:
    """Signed 64-bit identity of a shingle set, whatever its order."""
    with np.errstate(over="ignore"):
        total = mix(shingles + np.uint64(0x51ED270B)).sum(dtype=np.uint64) + np.uint64(len(shingles))
        return int(mix(total.reshape(1)).view(np.int64)[0])


def document_sets(documents: DataFrame) -> DataFrame:
    """``(doc_id, set_id, n_shingles)``; a text without words has no ``set_id``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(set_identity(s) if len(s) else None, len(s))
                     for words in split_words(batch.column(1)) for s in shingle_sets(words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.int64()), pa.array([n for _, n in found], pa.int64())],
                ["doc_id", "set_id", "n_shingles"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id long, set_id long, n_shingles long")


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1], True]) if len(values) else np.zeros(1, np.int64)


def _sliced(slices: int):
    """Send each set's shingles to the slices that count them, packed by batch."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(0)):
                sets = {set_identity(s): s for s in shingle_sets(words) if len(s)}
                if not sets:
                    continue
                sizes = np.array([len(s) for s in sets.values()])
                tokens = np.concatenate(list(sets.values()))
                home = (tokens >> np.uint64(32)) % np.uint64(slices)
                order = np.argsort(home.astype(np.uint16) if slices < 65536 else home, kind="stable")
                cuts = np.searchsorted(home[order], np.arange(slices + 1))
                owner = np.repeat(np.arange(len(sizes)), sizes)[order]
                tokens, ids = tokens.astype(np.uint32)[order], np.fromiter(sets, np.int64)
                rows = []
                for k in np.flatnonzero(np.diff(cuts)).tolist():
                    own = owner[cuts[k]: cuts[k + 1]]
                    begin = _runs(own)
                    who = own[begin[:-1]]
                    rows.append((k, ids[who].tobytes(), sizes[who].astype(np.uint32).tobytes(),
                                 np.diff(begin).astype(np.uint32).tobytes(), tokens[cuts[k]: cuts[k + 1]].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 4])],
                    ["slice", "sets", "sizes", "runs", "tokens"])

    return send


def _joined(column: pa.ChunkedArray, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


def _shared(buckets: int):
    """Of one slice, the shingles that occur in two or more sets, with their number of sets."""

    def count(table: pa.Table) -> pa.Table:
        runs = _joined(table["runs"], np.uint32)
        sets, sizes = np.repeat(_joined(table["sets"], np.int64), runs), np.repeat(_joined(table["sizes"], np.uint32), runs)
        tokens = _joined(table["tokens"], np.uint32)
        order = np.lexsort((sets, tokens))
        tokens, sets, sizes = tokens[order], sets[order], sizes[order]
        new_token = np.r_[True, tokens[1:] != tokens[:-1]]
        first = np.r_[True, sets[1:] != sets[:-1]] | new_token  # copies of a set in other batches count once
        tokens, sets, sizes, new_token = tokens[first], sets[first], sizes[first], new_token[first]
        begin = np.flatnonzero(np.r_[new_token, True])
        found = np.repeat(np.diff(begin), np.diff(begin))
        keep = found > 1
        tokens, sets, sizes, found = tokens[keep], sets[keep], sizes[keep], found[keep]
        token = (tokens.astype(np.int64) << 20) | (table["slice"][0].as_py() if len(table) else 0)
        home = (sets.view(np.uint64) >> np.uint64(7)) % np.uint64(buckets)
        order = np.argsort(home, kind="stable")
        cuts = np.searchsorted(home[order], np.arange(buckets + 1))
        rows = [(k, *(x[order[cuts[k]: cuts[k + 1]]].tobytes() for x in (sets, sizes, token, found.astype(np.uint32))))
                for k in np.flatnonzero(np.diff(cuts)).tolist()]
        columns = list(zip(*rows)) or [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int32(), *[pa.binary()] * 4])],
                        names=["bucket", "sets", "sizes", "tokens", "found"])

    return count


def _rarest(threshold_percent: int):
    """Of one bucket of sets, those that may be linked, with their rarest shared shingles."""

    def choose(table: pa.Table) -> pa.Table:
        sets, sizes = _joined(table["sets"], np.int64), _joined(table["sizes"], np.uint32).astype(np.int64)
        tokens, found = _joined(table["tokens"], np.int64), _joined(table["found"], np.uint32)
        order = np.lexsort((tokens, found, sets))
        sets, sizes, tokens, found = sets[order], sizes[order], tokens[order], found[order]
        begin = _runs(sets)
        count = np.repeat(np.diff(begin), np.diff(begin))
        needed = -(-threshold_percent * sizes // 100)
        place = np.arange(len(sets)) - np.repeat(begin[:-1], np.diff(begin)) + np.maximum(sizes - count, 0)
        typical = np.add.reduceat(np.log2(found), begin[:-1]) / sizes[begin[:-1]] if len(sets) else np.zeros(0)
        keep = (count >= needed) & (place <= sizes - needed)
        return pa.table({"set_id": sets[keep], "size": sizes[keep], "token": tokens[keep], "place": place[keep],
                         "typical": np.repeat(typical, np.diff(begin))[keep]})

    return choose


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles and its minimum hashes under a few hash functions."""
    salts = mix(np.arange(1, GROUP_KEYS + 1, dtype=np.uint64))
    for batch in batches:
        at = 0
        for words in split_words(batch.column(1)):
            sets = list(shingle_sets(words))
            keys = [[int(mix(s ^ salt).min().view(np.int64)) for salt in salts] if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(sets)), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                 pa.array(keys, pa.list_(pa.int64()))], ["set_id", "shingles", "keys"])
            at += len(sets)


def _linked(threshold_percent: int):
    common = F.size(F.array_intersect("x.shingles", "y.shingles"))
    return 100 * common >= threshold_percent * (F.size("x.shingles") + F.size("y.shingles") - common)


def _compare(pairs: DataFrame, sets: DataFrame, threshold_percent: int) -> DataFrame:
    """The pairs ``(x, y)`` whose shingle sets reach the threshold."""
    held = sets.select("set_id", "shingles")
    return (pairs.join(held.alias("x"), F.col("x.set_id") == F.col("a"))
            .join(held.alias("y"), F.col("y.set_id") == F.col("b"))
            .where(_linked(threshold_percent)).select("a", "b"))


def similar_sets(documents: DataFrame, members: DataFrame, threshold_percent: int = 75) -> DataFrame:
    """Links ``(a, b)`` between distinct sets that connect all sets whose Jaccard
    similarity reaches the threshold: a link may be left out only where others
    already connect its two ends."""
    spark = documents.sparkSession
    distinct = members.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    total = distinct.agg(F.sum("n")).first()[0] or 0
    slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // SLICE_SHINGLES))
    packed = documents.select("text").mapInArrow(
        _sliced(slices), "slice int, sets binary, sizes binary, runs binary, tokens binary")
    shared = packed.groupBy("slice").applyInArrow(
        _shared(slices), "bucket int, sets binary, sizes binary, tokens binary, found binary")
    prefixes = cut_lineage(shared.groupBy("bucket").applyInArrow(
        _rarest(threshold_percent), "set_id long, size long, token long, place long, typical double"))

    # texts of the sets that are left, one document for each
    left = cut_lineage(prefixes.groupBy("set_id").agg(F.first("typical").alias("typical")).join(distinct, "set_id"))
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(
        small_side(left.select("doc_id", "set_id")), "doc_id").select("set_id", "text")
    sets = cut_lineage(texts.mapInArrow(_shingle_rows, "set_id long, shingles array<long>, keys array<long>")
                       .dropDuplicates(["set_id"]).join(left.select("set_id", "typical"), "set_id"))

    # groups: everyone is compared with the most typical set of the same minimum hash
    keyed = sets.select("set_id", "typical", F.posexplode("keys").alias("k", "key"))
    leaders = keyed.groupBy("k", "key").agg(F.max_by("set_id", F.struct("typical", "set_id")).alias("b"))
    pairs = keyed.join(leaders, ["k", "key"]).select(F.col("set_id").alias("a"), "b").where("a <> b").distinct()
    within = cut_lineage(_compare(pairs, sets, threshold_percent))
    group_of = connected_components(within, "a", "b").withColumnsRenamed({"node": "set_id", "component": "family"})
    group_of = sets.select("set_id").join(group_of, "set_id", "left").withColumn(
        "family", F.coalesce("family", "set_id"))
    blocks = group_of.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / GROUP_MEMBERS).alias("blocks"))
    group_of = cut_lineage(group_of.join(blocks, "family").select(
        "set_id", "family", F.expr("pmod(xxhash64(set_id), blocks)").cast("int").alias("block")))

    # candidates in other groups: the smaller set is found by an even shorter prefix
    entries = prefixes.select("set_id", "size", "token", "place").join(group_of, "set_id")
    overlap = F.ceil(threshold_percent * (F.col("p.size") + F.col("q.size")) / (100 + threshold_percent))
    least = F.ceil(2 * threshold_percent * F.col("size") / (100 + threshold_percent))
    found = (entries.alias("p").join(entries.where(F.col("place") <= F.col("size") - least).alias("q"), "token")
             .where("p.family <> q.family and (q.size, q.set_id) < (p.size, p.set_id)")
             .where(100 * F.col("q.size") >= threshold_percent * F.col("p.size"))
             .where(F.least(F.col("p.size") - F.col("p.place"), F.col("q.size") - F.col("q.place")) >= overlap)
             .select(F.col("p.set_id").alias("a"), F.col("q.family").alias("family"), F.col("q.block").alias("block"))
             .distinct())
    found = cut_lineage(found)
    unions = (group_of.join(found.select("family", "block").distinct(), ["family", "block"]).join(sets, "set_id")
              .groupBy("family", "block").agg(F.array_distinct(F.flatten(F.collect_list("shingles"))).alias("union")))
    opened = (found.join(unions, ["family", "block"]).join(sets, F.col("set_id") == F.col("a"))
              .where(100 * F.size(F.array_intersect("shingles", "union")) >= threshold_percent * F.size("shingles"))
              .select("a", "family", "block"))
    across = _compare(opened.join(group_of, ["family", "block"]).select("a", F.col("set_id").alias("b")),
                      sets, threshold_percent)
    return within.union(across)


def near_documents(documents: DataFrame, threshold_percent: int = 75) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents``.

    Two documents are linked when the Jaccard similarity of their sets of
    five-word shingles reaches the threshold; a component is all documents that
    links connect, named by its smallest ``doc_id``. Texts of one to four words
    are one shingle. Null texts and texts without words have no shingles and
    are linked with nothing. Repeated rows are returned as often as they occur;
    other columns, whatever their names, are ignored.
    """
    members = cut_lineage(document_sets(documents))
    links = similar_sets(documents, members, threshold_percent)
    families = connected_components(links, "a", "b").withColumnsRenamed({"node": "set_id", "component": "family"})
    smallest = members.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    labelled = smallest.join(families, "set_id", "left").withColumn("family", F.coalesce("family", "set_id"))
    named = labelled.join(labelled.groupBy("family").agg(F.min("first").alias("component_id")), "family")
    return members.join(named.select("set_id", "component_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
