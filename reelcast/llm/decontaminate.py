"""Find benchmark passages in documents with a prefix-filtered set join.

An item counts as present where 13 consecutive words of it occur in a document
(all its words, if it has fewer). Each such window is a set of five-word
shingles, and a document holds the window only if it holds all of them, so one
"prefix" shingle is enough to look for: the rarest one in the corpus. Only
places where such a shingle occurs are joined with windows; there the window
must fit between the ends of the text, and then all its words are compared.

The benchmark may have any size: documents are searched through a bitmap of
fixed length, and what passes it by chance finds no partner in the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.llm.words import ALPHANUMERIC, SHINGLE_WORDS, split_words, windows
from reelcast.session import cut_lineage

WINDOW_WORDS = 13
BITMAP = 1 << 23


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every item: its words and its shingles."""
    for batch in batches:
        rows, at = ([], [], []), 0
        for words in split_words(batch.column(1), ALPHANUMERIC):
            for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
                size = min(WINDOW_WORDS, b - a)
                for k in range(a, b - size + 1) if size else ():
                    held = words.hashes[k: k + size]
                    rows[0].append(at)
                    rows[1].append(held.view(np.int64))
                    rows[2].append(windows(held, min(SHINGLE_WORDS, size)).view(np.int64))
                at += 1
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows[0], pa.int64())), pa.array(rows[1], pa.list_(pa.int64())),
             pa.array(rows[2], pa.list_(pa.int64()))], ["item_id", "words", "shingles"])


class ShingleFilter:
    """Bitmap of fixed length over shingles: no false negatives."""

    def __init__(self, shingles: DataFrame, column: str, sizes: list[int]):
        value = F.col(column)
        spots = shingles.select(F.explode(F.array(
            F.pmod(value, F.lit(BITMAP)), F.pmod(F.shiftrightunsigned(value, 32), F.lit(BITMAP)))).alias("spot")).distinct()
        bits = np.zeros(BITMAP, dtype=bool)
        bits[spots.toArrow()["spot"].to_numpy()] = True  # at most BITMAP numbers
        self.bits, self.sizes = np.packbits(bits), sizes

    def unpacked(self) -> np.ndarray:
        return np.unpackbits(self.bits).view(bool)


def _passing(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    found = np.flatnonzero(bits[hashes & np.uint64(BITMAP - 1)])
    return found[bits[(hashes[found] >> np.uint64(32)) & np.uint64(BITMAP - 1)]]


def _inside(found: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Those shingle positions that lie within one text, and their texts."""
    text = np.searchsorted(bounds, found, side="right") - 1
    keep = found + size <= bounds[np.minimum(text + 1, len(bounds) - 1)]
    return found[keep], text[keep]


def _count(wanted: ShingleFilter):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.unpacked()
        for batch in batches:
            found = [np.zeros(0, dtype=np.uint64)]
            for words in split_words(batch.column(0), ALPHANUMERIC):
                for size in wanted.sizes:
                    hashes = windows(words.hashes, size)
                    at, _ = _inside(_passing(hashes, bits), words.bounds, size)
                    found.append(hashes[at])
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    return count


PLACE = "array<struct<shingle:long,at:long,before:long,around:array<long>>>"


def _places(wanted: ShingleFilter):
    """Per text, its number of words and the places worth joining, with the words around them."""
    reach = WINDOW_WORDS - 1
    kind = pa.list_(pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.int64()),
                               ("around", pa.list_(pa.int64()))]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.unpacked()
        for batch in batches:
            sizes, places = [], [[] for _ in range(batch.num_rows)]
            for words in split_words(batch.column(1), ALPHANUMERIC):
                sizes.append(np.diff(words.bounds))
                for size in wanted.sizes:
                    hashes = windows(words.hashes, size)
                    for at, text in zip(*(x.tolist() for x in _inside(_passing(hashes, bits), words.bounds, size))):
                        first, last = int(words.bounds[text]), int(words.bounds[text + 1])
                        begin = max(first, at - reach)
                        around = words.hashes[begin: min(last, at + WINDOW_WORDS)].view(np.int64)
                        places[words.first + text].append((int(hashes[at: at + 1].view(np.int64)[0]), at - first, at - begin, around))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(sizes) if sizes else [], pa.int64()),
                 pa.array([[dict(zip(("shingle", "at", "before", "around"), p)) for p in x] for x in places], kind)],
                ["doc_id", "n_words", "places"])

    return find


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, items)`` for every row of ``documents``.

    ``n_hit`` counts the document's words that lie inside any occurrence of a
    window of a benchmark item, ``items`` lists the distinct ``item_id`` of those
    windows. Words are runs of letters, digits and non-ASCII characters, A-Z in
    lower case. Null texts and items have no words. Repeated rows are returned as
    often as they occur; an empty benchmark hits nothing; other columns are
    ignored.
    """
    kind = benchmark.select("item_id").dtypes[0][1]
    items = cut_lineage(benchmark.select("item_id", "text").mapInArrow(
        _item_windows, f"item_id {kind}, words array<long>, shingles array<long>"))
    shingles = items.select(F.explode("shingles").alias("shingle")).distinct()
    sizes = [r.n for r in items.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("n")).distinct().collect()]
    counts = cut_lineage(documents.select("text").mapInArrow(
        _count(ShingleFilter(shingles, "shingle", sizes)), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")))

    # the rarest shingle stands for its window; a shingle that no document has excludes the window
    numbered = cut_lineage(items.select("*", F.monotonically_increasing_id().alias("window")))
    ranked = numbered.select("window", F.posexplode("shingles").alias("offset", "shingle")).join(counts, "shingle", "left")
    rarest = ranked.groupBy("window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("r")).where("r.n > 0")
    prefixes = cut_lineage(numbered.join(rarest, "window").select("item_id", "words", "r.shingle", "r.offset"))
    found = documents.select("doc_id", "text").mapInArrow(
        _places(ShingleFilter(prefixes, "shingle", sizes)),
        f"doc_id {documents.select('doc_id').dtypes[0][1]}, n_words long, places {PLACE}")
    rows = cut_lineage(found.select("*", F.monotonically_increasing_id().alias("row")))

    places = rows.select("row", F.explode("places").alias("p")).select("row", "p.*")
    start = F.col("before") - F.col("offset")
    hits = (places.join(prefixes, "shingle")
            .where((start >= 0) & (start + F.size("words") <= F.size("around")))
            .where(F.slice("around", (start + 1).cast("int"), F.size("words")) == F.col("words"))
            .select("row", "item_id", (F.col("at") - F.col("offset")).alias("from"), F.size("words").alias("n")))
    words = hits.select("row", F.explode(F.sequence("from", F.col("from") + F.col("n") - 1)).alias("word")).distinct()
    n_hit = words.groupBy("row").agg(F.count(F.lit(1)).alias("n_hit"))
    held = hits.groupBy("row").agg(F.collect_set("item_id").alias("items"))
    return rows.join(n_hit.join(held, "row"), "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast(f"array<{kind}>")).alias("items"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words lie in benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
