"""Near-duplicate lines: MinHash over character shingles, exact check, components.

Every line gets a MinHash signature of its five-character shingles. Lines that
agree in one of 17 bands of the signature are candidates; their exact Jaccard
similarity decides. A few lines of each band are compared with all others first,
then every two lines of it that are not connected yet. Of the lines that links
connect, one occurrence is kept.

Most candidates are far apart. Short sketches of the lines rule them out, so that
texts travel only for the rest. Every shingle of a line sets one bit of its sketch. Two
sketches never differ in more bits than the lines do in shingles, so no similar pair
is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.components import connected_components, small_side
from reelcast.llm.words import CHUNK_BYTES, mix, powers
from reelcast.session import cut_lineage

# One changed letter alters five shingles, which a line of 33 characters or more can bear at a similarity of 0.7.
SHINGLE_CHARS = 5
# Two lines of that similarity agree in one of the bands with a probability of 0.99.
BANDS, BAND_ROWS = 17, 4
SLICE_KEYS = 2_000_000
BLOCK_LINES, BUCKET_LINES = 1000, 10_000
SKETCH_BITS = 512

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _character_values() -> np.ndarray:
    codes = np.arange(65536, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1))


def line_shingles(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashed character shingles of all lines, about a million characters at a time.

    Yields the position of the first line, the hash of the shingle that begins at
    each character, and for every line where its shingles begin and end. A line
    shorter than a shingle is one shingle.
    """
    values, sizes = _character_values(), pc.utf8_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, first = np.cumsum(sizes), 0
    power, inverse = powers(np.uint64(_BASE), CHUNK_BYTES + 1), powers(np.uint64(_INVERSE), CHUNK_BYTES + 1)
    while first < len(column):
        before = int(ends[first] - sizes[first])
        last = min(max(int(np.searchsorted(ends, before + CHUNK_BYTES, side="right")), first + 1), len(column))
        codes = np.frombuffer("".join(column.slice(first, last - first).to_pylist()).encode("utf-32-le"), dtype=np.uint32)
        if len(codes) >= len(power):
            power, inverse = powers(np.uint64(_BASE), len(codes) + 1), powers(np.uint64(_INVERSE), len(codes) + 1)
        value = values[codes & np.uint32(0xFFFF)] + (codes >> np.uint32(16))
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(value * power[: len(codes)], out=sums[1:])
        stop = ends[first:last] - before
        start = stop - sizes[first:last]
        upto = np.minimum(np.arange(len(codes)) + SHINGLE_CHARS, len(codes))
        hashes = (sums[upto] - sums[:-1]) * inverse[: len(codes)]
        short = np.flatnonzero(sizes[first:last] < SHINGLE_CHARS)
        hashes[start[short]] = (sums[stop[short]] - sums[start[short]]) * inverse[start[short]]
        yield first, hashes, np.stack([start, np.maximum(stop - SHINGLE_CHARS + 1, start + 1)], axis=1)
        first = last


def sketches(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The position of the first line, then the number of shingles (repeated ones too) and the sketch of each line."""
    for first, hashes, cuts in line_shingles(column):
        sizes = cuts[:, 1] - cuts[:, 0]
        at = np.arange(sizes.sum()) + np.repeat(cuts[:, 0] - np.cumsum(sizes) + sizes, sizes)
        bit = (hashes[at] >> np.uint64(65 - SKETCH_BITS.bit_length())).astype(np.int64)
        bits = np.zeros(len(cuts) * SKETCH_BITS, dtype=bool)
        bits[bit + np.repeat(np.arange(len(cuts)) * SKETCH_BITS, sizes)] = True
        yield first, sizes, np.packbits(bits.reshape(-1, SKETCH_BITS), axis=1)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sizes, bits in sketches(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sizes)), pa.array(sizes.astype(np.int32)), _packed(bits)], ["line", "shingles", "sketch"])


def _packed(rows: np.ndarray) -> pa.Array:
    """Rows of bytes as a binary column."""
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _bits(column: pa.Array) -> np.ndarray:
    """The sketches of a binary column, as rows of 64-bit words."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)


def may_link(x: np.ndarray, y: np.ndarray, shingles: np.ndarray, threshold_percent: int) -> np.ndarray:
    """False where sketches show that two lines, which have at most ``shingles`` together, miss the threshold."""
    differ = np.bitwise_count(x ^ y).sum(axis=-1, dtype=np.int64)
    return (100 + threshold_percent) * differ <= (100 - threshold_percent) * shingles


def _signed(slices: int):
    """Band keys of all distinct lines, packed by the slice that compares them."""
    odd = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, hashes, cuts in line_shingles(batch.column(1)):
                short = np.append((hashes >> np.uint64(32)).astype(np.uint32), np.uint32(0))
                bands = np.zeros((BANDS, len(cuts)), dtype=np.uint64)
                for k, factor in enumerate(odd):
                    least = np.minimum.reduceat(short * factor, cuts.ravel())[::2]
                    bands[k // BAND_ROWS] = mix(bands[k // BAND_ROWS] + least + np.uint64(k))
                own, at = np.unique(keys[first: first + len(cuts)], return_index=True)
                band, line = bands[:, at].ravel(), np.tile(own, BANDS)
                home = (band >> np.uint64(40)) % np.uint64(slices)
                order = np.argsort(home, kind="stable")
                edges = np.searchsorted(home[order], np.arange(slices + 1))
                rows = [(k, band[order[edges[k]: edges[k + 1]]].astype(np.uint32).tobytes(),
                         line[order[edges[k]: edges[k + 1]]].tobytes()) for k in np.flatnonzero(np.diff(edges)).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.binary(), pa.binary()])],
                    ["slice", "bands", "lines"])

    return sign


def _candidates(table: pa.Table) -> pa.Table:
    """Pairs to compare first, and the bands that they do not cover in full.

    Rows without a ``band`` are pairs: each line of a band with the first line of
    that band and with the one before it. The others list the lines ``a`` of a
    band of ``b`` lines. Such a band is named by its lines, so that bands of the
    same lines become one.
    """
    bands = np.frombuffer(b"".join(table["bands"].to_pylist()), np.uint32)
    lines = np.frombuffer(b"".join(table["lines"].to_pylist()), np.int64)
    order = np.lexsort((lines, bands))
    bands, lines = bands[order], lines[order]
    fresh = np.r_[True, (bands[1:] != bands[:-1]) | (lines[1:] != lines[:-1])]
    bands, lines = bands[fresh], lines[fresh]
    begin = np.flatnonzero(np.r_[True, bands[1:] != bands[:-1], True])
    sizes = np.diff(begin)
    leader = np.repeat(lines[begin[:-1]], sizes)
    same = np.r_[False, bands[1:] == bands[:-1]]
    pairs = np.concatenate([np.stack([lines, leader], axis=1)[same], np.stack([lines[1:], lines[:-1]], axis=1)[same[1:]]])
    pairs = np.unique(pairs, axis=0)
    names = np.repeat(mix(np.add.reduceat(mix(lines.view(np.uint64)), begin[:-1])).view(np.int64), sizes)
    sizes = np.repeat(sizes, sizes)
    large = sizes > 3  # of up to three lines, the pairs above are all there are
    return pa.table({"a": np.r_[pairs[:, 0], lines[large]], "b": np.r_[pairs[:, 1], sizes[large]],
                     "band": pa.array(np.r_[pairs[:, 0], names[large]], mask=np.arange(len(pairs) + large.sum()) < len(pairs))})


def _sets(column: pa.Array) -> list[np.ndarray]:
    return [np.unique(hashes[a:b]) for _, hashes, cuts in line_shingles(column) for a, b in cuts.tolist()]


def _linked(threshold_percent: int):
    """The pairs whose texts reach the threshold. Texts travel, as their shingles are eight times larger."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, keep = batch.slice(at, 512), []
                for x, y in zip(_sets(part.column(2)), _sets(part.column(3))):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= threshold_percent * (len(x) + len(y) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep))

    return compare


def _near(threshold_percent: int):
    """The pairs that sketches do not rule out, with the number of bits in which they differ."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, shingles = _bits(batch["sketch"]), _bits(batch["other_sketch"]), batch["shingles"].to_numpy()
            near = may_link(x, y, shingles, threshold_percent)
            differ = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(differ)], ["a", "b", "differ"]).filter(pa.array(near))

    return compare


def near_others(bits: np.ndarray, shingles: np.ndarray, component: np.ndarray, block: np.ndarray, threshold_percent: int) -> np.ndarray:
    """True for lines that may be linked with a line of another component (and block, where lines of two blocks meet)."""
    near, several = np.zeros(len(bits), dtype=bool), bool((block != block[0]).any())
    for k in range(0, len(bits), 200):
        own = slice(k, k + 200)
        other = component[own, None] != component
        if several:
            other &= block[own, None] != block
        if other.any():
            near[own] = (other & may_link(bits[own, None], bits, shingles[own, None] + shingles, threshold_percent)).any(axis=1)
    return near


def _undecided(threshold_percent: int):
    """``near_others`` for all groups of lines in a bucket."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("key").combine_chunks()
        key, component, block, shingles = (table[c].to_numpy() for c in ("key", "component", "block", "shingles"))
        bits, begin = _bits(table["sketch"]), np.flatnonzero(np.r_[True, key[1:] != key[:-1], True])
        near = [near_others(bits[i:j], shingles[i:j], component[i:j], block[i:j], threshold_percent)
                for i, j in zip(begin[:-1].tolist(), begin[1:].tolist())]
        return table.select(["line", "component", "block", "key"]).filter(pa.array(np.concatenate(near)))

    return compare


def joining_pairs(sets: list[np.ndarray], component: np.ndarray, block: np.ndarray, threshold_percent: int) -> list[tuple[int, int]]:
    """Links that join the components of some lines as far as their similarities do.

    Lines are compared unless they are connected already. Where lines of two
    blocks meet, only those of different blocks are compared.
    """
    label, sizes, found = component.copy(), np.array([len(s) for s in sets]), []
    begin, several = np.r_[0, np.cumsum(sizes)], bool((block != block[0]).any())
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(ids), dtype=np.int32)
    for k in range(len(sets) - 1):
        other = label[k + 1:] != label[k]
        if several:
            other &= block[k + 1:] != block[k]
        if not other.any():
            continue
        own = ids[begin[k]: begin[k + 1]]
        held[own] = 1
        common = np.add.reduceat(held[ids[begin[k + 1]:]], begin[k + 1: -1] - begin[k + 1])
        held[own] = 0
        near = other & (100 * common >= threshold_percent * (sizes[k + 1:] + sizes[k] - common))
        for m in (np.flatnonzero(near) + k + 1).tolist():
            if label[m] != label[k]:
                found.append((k, m))
                label[label == label[m]] = label[k]
    return found


def _joined(threshold_percent: int):
    """``joining_pairs`` for all groups of lines in a bucket."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("key").combine_chunks()
        key, line, component, block = (table[c].to_numpy() for c in ("key", "line", "component", "block"))
        begin, found = np.flatnonzero(np.r_[True, key[1:] != key[:-1], True]), []
        sets = _sets(table["text"].combine_chunks())
        for i, j in zip(begin[:-1].tolist(), begin[1:].tolist()):
            found += [(line[i + k], line[i + m]) for k, m in joining_pairs(sets[i:j], component[i:j], block[i:j], threshold_percent)]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _apart(bands: DataFrame, links: DataFrame) -> DataFrame:
    """The bands whose lines ``links`` do not all connect, with the component of every line."""
    families = connected_components(links, "a", "b").withColumnRenamed("node", "line")
    labelled = cut_lineage(bands.join(families, "line", "left").withColumn("component", F.coalesce("component", "line")))
    split = labelled.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return cut_lineage(labelled.join(split.select("band"), "band", "left_semi"))


def _between(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """The pairs that ``links`` do not connect."""
    families = connected_components(links, "a", "b")
    ends = [families.select(F.col("node").alias(c), F.col("component").alias(f"{c}_family")) for c in ("a", "b")]
    return pairs.join(ends[0], "a", "left").join(ends[1], "b", "left").where(
        F.coalesce("a_family", "a") != F.coalesce("b_family", "b")).select("a", "b")


def _links(found: DataFrame, texts: DataFrame, slices: int, threshold_percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all lines of a band whose similarity reaches the threshold."""

    def texts_of(wanted: DataFrame) -> DataFrame:
        return texts.join(small_side(cut_lineage(wanted.distinct())), "line")

    def near(pairs: DataFrame) -> DataFrame:
        other = sketched.select(F.col("line").alias("b"), F.col("shingles").alias("more"), F.col("sketch").alias("other_sketch"))
        return cut_lineage(pairs.join(sketched.withColumnRenamed("line", "a"), "a").join(other, "b").select(
            "a", "b", (F.col("shingles") + F.col("more")).alias("shingles"), "sketch", "other_sketch").mapInArrow(
            _near(threshold_percent), "a long, b long, differ int"))

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = cut_lineage(pairs)
        own = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("line")))
        return cut_lineage(pairs.join(own.select(F.col("line").alias("a"), F.col("text").alias("x")), "a")
                           .join(own.select(F.col("line").alias("b"), F.col("text").alias("y")), "b")
                           .select("a", "b", "x", "y").mapInArrow(_linked(threshold_percent), "a long, b long"))

    bands = found.where("band is not null").select("band", F.col("a").alias("line"), F.col("b").alias("size"))
    pairs = found.where("band is null").select("a", "b")
    sketched = cut_lineage(texts.mapInArrow(_sketched, "line long, shingles int, sketch binary"))

    # The nearest line of each connects most of them, so that few other pairs are left to compare.
    close = near(pairs)
    links = linked(close.groupBy("a").agg(F.min_by("b", F.struct("differ", "b")).alias("b")))
    links = links.union(linked(_between(close, links)))

    # The original of many variants shares more bands with them than they do with each other.
    apart = _apart(bands, links)
    if apart.isEmpty():
        return links
    weights = apart.groupBy("line").agg(F.sum("size").alias("weight"))
    typical = apart.join(weights, "line").groupBy("band").agg(
        F.max_by(F.struct("line", "component"), F.struct("weight", "line")).alias("typical"))
    close = near(apart.join(typical, "band").where("component <> typical.component").select(
        F.col("line").alias("a"), F.col("typical.line").alias("b")).distinct())
    links = links.union(linked(close.select("a", "b")))

    # Whatever is still apart is compared in full. Large bands are dealt into blocks, and every two blocks meet.
    blocks = F.ceil(F.col("size") / BLOCK_LINES).cast("int")
    rest = _apart(bands, links).withColumn("block", F.pmod(F.xxhash64("line"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rest = cut_lineage(rest.select("line", "component", "block", F.xxhash64(
        "band", F.least("block", "other"), F.greatest("block", "other")).alias("key")))

    def bucketed(rows: DataFrame, count: int):
        return rows.withColumn("bucket", F.pmod("key", F.lit(max(slices, -(-count // BUCKET_LINES))))).groupBy("bucket")

    rest = cut_lineage(bucketed(rest.join(sketched, "line"), rest.count()).applyInArrow(
        _undecided(threshold_percent), "line long, component long, block int, key long"))
    return links.union(cut_lineage(bucketed(rest.join(texts_of(rest.select("line")), "line"), rest.count()).applyInArrow(
        _joined(threshold_percent), "a long, b long")))


def text_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, line_no, text, line)`` for every line that is not blank; ``line`` identifies equal texts."""
    split = documents.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
    return split.withColumn("text", F.trim("text")).where("text <> ''").withColumn("line", F.xxhash64("text"))


def repeated_lines(documents: DataFrame, threshold_percent: int = 70) -> DataFrame:
    """``(doc_id, line_no, component, kept)`` for every line that is not blank.

    Lines are linked when the Jaccard similarity of their sets of five-character
    shingles (A-Z in lower case) reaches the threshold; equal lines always are.
    Of each component the occurrence with the smallest ``doc_id`` and
    ``line_no`` is kept. Line numbers count from 0 and include blank lines. A null text has no
    lines. Rows that repeat both id and text count as one document.
    """
    spark = documents.sparkSession
    lines = text_lines(documents)
    places = cut_lineage(lines.select("doc_id", "line_no", "line"))
    slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-places.count() * BANDS // SLICE_KEYS))
    pairs = cut_lineage(lines.select("line", "text").mapInArrow(_signed(slices), "slice int, bands binary, lines binary")
                        .groupBy("slice").applyInArrow(_candidates, "a long, b long, band long").distinct())
    wanted = cut_lineage(pairs.where("band is null").select(F.explode(F.array("a", "b")).alias("line")).distinct())
    texts = cut_lineage(lines.select("line", "text").join(small_side(wanted), "line").groupBy("line").agg(F.min("text").alias("text")))
    links = _links(pairs, texts, slices, threshold_percent)
    families = connected_components(links, "a", "b").withColumnRenamed("node", "line")
    found = places.join(families, "line", "left").select(
        "doc_id", "line_no", F.coalesce("component", "line").alias("component"))
    keepers = found.groupBy("component").agg(F.min(F.struct("doc_id", "line_no")).alias("keeper"))
    return found.join(keepers, "component").select(
        "doc_id", "line_no", "component",
        (F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (F.col("line_no") == F.col("keeper.line_no"))).alias("kept"))


def without_repeated_lines(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """``documents`` with only the kept and the blank lines of every text, given the result of ``repeated_lines``."""
    dropped = lines.where("not kept").groupBy("doc_id").agg(F.collect_set("line_no").alias("line_nos"))
    kept = F.filter(F.split("d.text", "\n"), lambda _, at: ~F.array_contains("x.line_nos", at))
    text = F.when(F.col("x.line_nos").isNull(), F.col("d.text")).otherwise(F.array_join(kept, "\n")).alias("text")
    return documents.alias("d").join(dropped.alias("x"), F.col("d.doc_id") == F.col("x.doc_id"), "left").select(
        *(text if c == "text" else F.col(f"d.`{c}`") for c in documents.columns))
