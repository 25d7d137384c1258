"""N-gram language model in a compact trie with Elias-Fano style levels.

Level 1 holds all words of the training texts, level n the n-grams seen at least
twice. An n-gram's key is its context's number times the vocabulary size plus
its last word's number, so the children of a context lie together and keys only
rise. Keys are split as in Elias-Fano coding: the high part becomes monotone
pointers, the low part is stored in 32 bits. A word is searched only among the
children of its context. Discounted probabilities and back-off weights take one
byte each.

N-grams are counted in parallel, in ranges of keys. The finished levels are
written to files that Spark sends to every executor, where tasks map them into
memory; a level's size is that of its distinct n-grams, not of the texts.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.words import Words, split_words
from reelcast.session import cut_lineage

WORD_BITS = 52
END_OF_TEXT = np.uint64(0xE0D)
DISCOUNT = 0.75
# One byte codes: probability 10 ** (-code / CODES_PER_DECADE); the last code is about 1e-7.
CODES_PER_DECADE = 36.0


def encode(probabilities: np.ndarray) -> np.ndarray:
    """One-byte codes of the next smaller probability on a logarithmic scale."""
    with np.errstate(divide="ignore"):
        return np.clip(np.ceil(-np.log10(probabilities) * CODES_PER_DECADE - 1e-9), 0, 255).astype(np.uint8)


DECODED = 10.0 ** (-np.arange(256) / CODES_PER_DECADE)


class Level:
    """Sorted keys in two parts, with arrays that belong to them, all mapped from files."""

    def __init__(self, shift: int, parts: dict[str, np.ndarray]):
        self.shift, self.parts = shift, parts

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key, or -1: the successor of its low part within the range of its high part."""
        pointers, low = self.parts["pointers"], self.parts["low"]
        high = (keys >> np.uint64(self.shift)).astype(np.int64)
        wanted = (keys & np.uint64((1 << self.shift) - 1)).astype(np.uint32)
        first, last = pointers[high].astype(np.int64), pointers[high + 1].astype(np.int64)
        end = last.copy()
        while (open_ := first < last).any():
            middle = (first + last) >> 1
            less = open_ & (low[np.minimum(middle, len(low) - 1)] < wanted)
            first, last = np.where(less, middle + 1, first), np.where(less | ~open_, last, middle)
        return np.where((first < end) & (low[np.minimum(first, len(low) - 1)] == wanted), first, -1)


class Model:
    """Names and sizes of the level files; executors open them on first use in a task."""

    def __init__(self):
        self.tokens, self.vocabulary, self.files = 0, 0, []
        self.folder, self.counts = tempfile.mkdtemp(prefix="levels-"), None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"counts": None}  # only needed while levels are added

    def add_level(self, rows: DataFrame, universe: int) -> None:
        """Write the level of ``rows`` (key ranges with their counts) to files, one range at a time, and send them."""
        n = int(rows.agg(F.sum(F.octet_length("keys"))).first()[0] or 0) // 8
        shift = min(32, max(0, int(universe - 1).bit_length() - max(4, n // 4).bit_length()))
        self.files.append((f"level{len(self.files) + 1}-{uuid.uuid4().hex}", shift, []))
        pointers = self._array("pointers", (universe - 1 >> shift) + 2, np.uint64 if n >> 32 else np.uint32)
        low, counts = self._array("low", n + 1, np.uint32), self._array("counts", n + 1, np.int64)
        longer = self.counts is not None
        share = self._array("share", n + 1, np.uint8) if longer else None
        rest = np.ones(0) if not longer else self._array("unsent", len(self.counts), np.float32)
        rest[:] = 1
        at, opened = 0, 0
        for row in rows.orderBy("slice").toLocalIterator():
            keys, seen = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["counts"], np.int64)
            if not len(keys):
                continue
            high, end = (keys >> np.uint64(shift)).astype(np.int64), at + len(keys)
            pointers[opened: high[-1] + 1] = at + np.searchsorted(high, np.arange(opened, high[-1] + 1))
            opened = int(high[-1]) + 1
            low[at:end], counts[at:end] = keys & np.uint64((1 << shift) - 1), seen
            if longer:
                context = (keys // np.uint64(self.vocabulary)).astype(np.int64)
                share[at:end] = encode((seen - DISCOUNT) / self.counts[context])
                first = int(context[0])
                rest[first: context[-1] + 1] -= np.bincount(context - first, DECODED[share[at:end]])
            at = end
        pointers[opened:] = at
        if longer:
            codes = self._array("rest", len(rest), np.uint8, level=-2)
            for k in range(0, len(rest), 1 << 20):
                codes[k: k + (1 << 20)] = encode(np.maximum(rest[k: k + (1 << 20)], 1e-7))
            self._send(rows.sparkSession, "rest", level=-2)
        for part in ("pointers", "low", *(("share",) if longer else ("counts",))):
            self._send(rows.sparkSession, part)
        self.counts, self.vocabulary = counts, self.vocabulary or n

    def _array(self, part: str, size: int, kind: type, level: int = -1) -> np.ndarray:
        return np.lib.format.open_memmap(os.path.join(self.folder, f"{self.files[level][0]}-{part}.npy"), "w+", kind, (size,))

    def _send(self, spark: SparkSession, part: str, level: int = -1) -> None:
        name, _, held = self.files[level]
        spark.sparkContext.addFile(os.path.join(self.folder, f"{name}-{part}.npy"))
        held.append(part)

    def levels(self) -> list[Level]:
        return [Level(shift, {p: np.load(SparkFiles.get(f"{name}-{p}.npy"), mmap_mode="r") for p in parts})
                for name, shift, parts in self.files]


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word keys of consecutive texts, each followed by the end of text, and where texts begin."""
    keys = np.insert(words.hashes >> np.uint64(64 - WORD_BITS), words.bounds[1:], END_OF_TEXT)
    return keys, words.bounds + np.arange(len(words.bounds))


def grams(levels: list[Level], vocabulary: int, keys: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """For each order, the number of the n-gram that ends at each token, or -1."""
    found = [levels[0].find(keys)]
    for level in levels[1:]:
        wanted, context = extensions(found[-1], found[0], vocabulary, bounds)
        numbers = np.full(len(keys), -1)
        numbers[context] = level.find(wanted)
        found.append(numbers)
    return found


def extensions(numbers: np.ndarray, words: np.ndarray, vocabulary: int, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys that extend the n-gram before each token by the token, and the tokens that have one."""
    context = np.r_[np.full(1, -1), numbers[:-1]]
    context[bounds[:-1]] = -1
    at = np.flatnonzero((context >= 0) & (words >= 0))
    return context[at].astype(np.uint64) * np.uint64(vocabulary) + words[at].astype(np.uint64), at


def _pack(keys: np.ndarray, universe: int, slices: int) -> pa.RecordBatch:
    """Distinct keys with their counts, by range of keys; differences of sorted keys compress well."""
    keys, counts = np.unique(keys, return_counts=True)
    width = -(-universe // slices)
    cuts = np.searchsorted(keys, np.arange(slices + 1, dtype=np.uint64) * np.uint64(width))
    rows = [(k, np.diff(keys[cuts[k]: cuts[k + 1]], prepend=np.uint64(0)).tobytes(), counts[cuts[k]: cuts[k + 1]].astype(np.uint32).tobytes())
            for k in np.flatnonzero(np.diff(cuts)).tolist()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 3, [pa.int32(), pa.binary(), pa.binary()])], ["slice", "keys", "counts"])


def _count(model: Model | None, universe: int, slices: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = model.levels() if model else []
        for batch in batches:
            held = [np.zeros(0, dtype=np.uint64)]
            for words in split_words(batch.column(0)):
                keys, bounds = tokens(words)
                if levels:
                    found = grams(levels, model.vocabulary, keys, bounds)
                    keys, at = extensions(found[-1], found[0], model.vocabulary, bounds)
                    # an n-gram is no more frequent than the shorter one that ends it
                    keys = keys[(found[-1][at] >= 0) & (levels[0].parts["counts"][found[0][at]] > 1)]
                held.append(keys)
            yield _pack(np.concatenate(held), universe, slices)

    return count


def _summed(least: int):
    def add(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(np.frombuffer(x, np.uint64), dtype=np.uint64) for x in table["keys"].to_pylist()])
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32)
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order].astype(np.int64)
        begin = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        keys, counts = keys[begin], np.add.reduceat(counts, begin)
        keep = counts >= least
        return pa.table({"slice": table["slice"][:1], "keys": pa.array([keys[keep].tobytes()], pa.binary()),
                         "counts": pa.array([counts[keep].tobytes()], pa.binary())})

    return add


def _counted(texts: DataFrame, model: Model | None, universe: int, least: int) -> DataFrame:
    """Keys with their counts, in ranges of keys."""
    slices = max(16, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    schema = "slice int, keys binary, counts binary"
    return cut_lineage(texts.mapInArrow(_count(model, universe, slices), schema).groupBy("slice").applyInArrow(_summed(least), schema))


def train(texts: DataFrame, order: int = 3, least_count: int = 2) -> Model:
    """Train on the ``text`` column. N-grams of two words or more need ``least_count`` occurrences.

    A null text is an empty one. Without any text every word is unknown.
    """
    texts, model, universe = texts.select("text"), Model(), 1 << WORD_BITS
    model.add_level(_counted(texts, None, universe, 1), universe)
    model.tokens = int(sum(int(model.counts[k: k + (1 << 20)].sum(dtype=np.int64)) for k in range(0, len(model.counts), 1 << 20)))
    for _ in range(2, order + 1):
        universe = len(model.counts) * max(1, model.vocabulary)
        model.add_level(_counted(texts, model, universe, least_count), universe)
    return model


def score_texts(documents: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` for every row, over whole texts.

    Scores are log10 probabilities of the text and its end. ``base_score`` uses
    word counts alone, with half a count added to each word and to one unknown
    word; ``score`` interpolates longer n-grams with it. A null text is an empty
    one and has one token, its end.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = model.levels()
        for batch in batches:
            for words in split_words(batch.column(1)):
                keys, bounds = tokens(words)
                found = grams(levels, model.vocabulary, keys, bounds)
                known, chance = found[0] >= 0, np.full(len(keys), 0.5)
                chance[known] += levels[0].parts["counts"][found[0][known]]
                chance /= model.tokens + 0.5 * (model.vocabulary + 1)
                base = np.log10(chance)
                for shorter, longer, level, upper in zip(found, found[1:], levels, levels[1:]):
                    context = np.r_[np.full(1, -1), shorter[:-1]]
                    context[bounds[:-1]] = -1
                    at = np.flatnonzero(context >= 0)
                    chance[at] *= DECODED[level.parts["rest"][context[at]]]
                    at = np.flatnonzero(longer >= 0)
                    chance[at] += DECODED[upper.parts["share"][longer[at]]]
                first = bounds[:-1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, len(first)), pa.array(np.diff(bounds)),
                     pa.array(np.add.reduceat(known.astype(np.int64), first)), pa.array(np.add.reduceat(base, first)),
                     pa.array(np.add.reduceat(np.log10(chance), first))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return documents.select("doc_id", "text").mapInArrow(
        score, f"doc_id {documents.select('doc_id').dtypes[0][1]}, n_tokens long, n_known long, base_score double, score double")
