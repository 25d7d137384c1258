"""Mix sources to target weights by drawing fixed-length blocks of words.

Each source's documents are laid end to end in a fixed pseudorandom order and
cut into blocks of equal length. A source with a target of 1.3 times its words
is read 1.3 times: its blocks are taken in the order of one permutation per
pass. Output shards draw how many blocks they take from each source from a
multinomial distribution, and blocks are joined to their slots by number. No
text moves: the result is a table of spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reelcast.llm.words import count_words, mix
from reelcast.session import cut_lineage

BLOCK_WORDS = 256
# A source has at least so many blocks if it has the words, so that small sources meet their targets too.
LEAST_BLOCKS = 128
OUTPUT_SHARDS = 64
ORDER_BUCKETS = 1024
RUN = 65_536


def source_targets(sizes: list[tuple[str | None, int]], weights: tuple[float, ...] = (5, 2, 1),
                   share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. A target stops at ``most`` times its source's
    words and the rest is shared again by weight among the others.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {name: weights[k % len(weights)] for k, (name, _) in enumerate(ordered)}
    left, size, targets = share * sum(n for _, n in sizes), dict(sizes), {}
    while len(targets) < len(size):
        open_weight = sum(w for name, w in weight.items() if name not in targets)
        full = [n for n in size if n not in targets and left * weight[n] / open_weight >= most * size[n]]
        if not full:
            return targets | {n: left * weight[n] / open_weight for n in size if n not in targets}
        for name in full:
            targets[name] = float(most * size[name])
        left = share * sum(size.values()) - sum(targets.values())
    return targets


def draw_counts(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks per output shard and source: multinomial draws by what is left of
    each source's quota, so that all shards together take exactly the quotas."""
    rng, left = np.random.default_rng(seed), quotas.astype(np.int64).copy()
    out = np.zeros((shards, len(quotas)), dtype=np.int64)
    for k in range(shards):
        room = int(left.sum()) // (shards - k)
        while room:
            drawn = np.minimum(rng.multinomial(room, left / left.sum()), left)
            out[k] += drawn
            left -= drawn
            room -= int(drawn.sum())
    return out


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Position of ``index`` under a pseudorandom permutation of ``0 .. size - 1``
    chosen by ``seed`` (a four-round Feistel network, repeated until in range)."""
    half = np.array([max(1, (int(n - 1).bit_length() + 1) // 2) for n in np.unique(size)], dtype=np.uint64)
    half = half[np.searchsorted(np.unique(size), size)]
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        x, h, m, s = out[todo], half[todo], mask[todo], seed[todo].astype(np.uint64)
        left, right = x >> h, x & m
        for k in range(4):
            left, right = right, left ^ (mix(right + mix(s * np.uint64(4) + np.uint64(k + 1))) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


@F.pandas_udf(LongType())
def permuted_column(index: pd.Series, size: pd.Series, seed: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), size.to_numpy(), seed.to_numpy()))


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(count_words(batch.column(2)))], ["doc_id", "source", "size"])


def laid_out(documents: DataFrame) -> DataFrame:
    """Documents with their number of words and where they begin in their source.

    ``key`` names the source where null has to count as one. Running sums are
    taken within buckets of a source, so a source may hold any share of the rows.
    """
    kinds = dict(documents.select("doc_id", "source").dtypes)
    sized = documents.select("doc_id", "source", "text").mapInArrow(
        _sizes, f"doc_id {kinds['doc_id']}, source {kinds['source']}, size long")
    rows = cut_lineage(sized.select(
        "*", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
        F.xxhash64("doc_id", "size").alias("spot")).withColumn("bucket", F.pmod("spot", F.lit(ORDER_BUCKETS))))
    sums = rows.groupBy("key", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sums.select("key", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("key", "bucket").orderBy("spot", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    return rows.withColumn("upto", F.sum("size").over(within)).join(firsts, ["key", "bucket"]).select(
        "doc_id", "source", "key", "size", (F.col("first") + F.col("upto") - F.col("size")).alias("start"))


class Mix:
    """A drawn mixture: ``documents`` as laid out with their source's size and
    target, and ``spans``, the words that each output slot takes."""

    def __init__(self, documents: DataFrame, spans: DataFrame):
        self.documents, self.spans = documents, spans

    def taken(self) -> DataFrame:
        """Each document with ``taken``, the words the mix takes of it, repeats counted."""
        words = self.spans.groupBy("key", "start").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
        return self.documents.join(words, ["key", "start"], "left").select(
            "doc_id", "source", "size", "source_size", "target",
            F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS, seed: int = 17) -> Mix:
    """Draw a mixture of all ``documents`` with the targets of ``source_targets``.

    ``spans`` has one row for each document part in an output slot: ``shard``,
    ``slot``, ``place`` (word offset in the slot), ``doc_id``, ``from_word``,
    ``to_word`` (exclusive), ``turn`` (which pass over the source) and the
    document's ``key`` and ``start``. The words taken from a source differ from
    its target by less than a block. Blocks have ``block_words`` words, or fewer in
    a source that would have less than LEAST_BLOCKS of them. No document is taken
    more than ``most`` times, rounded up. Null texts and texts without words are in no span.
    One row per source is kept on Spark's driver, as the weights are. Equal input
    and seed give the same mixture.
    """
    spark = documents.sparkSession
    docs = cut_lineage(laid_out(documents))
    found = docs.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("size")).collect()
    targets = source_targets([(r.source, r.size) for r in found], weights, share, most)
    lengths = {r.key: max(1, min(block_words, r.size // LEAST_BLOCKS)) for r in found}
    rows = sorted((r.key, r.size, float(targets[r.source]), -(-r.size // lengths[r.key])) for r in found)
    quotas = np.array([min(round(t / (n / b)), int(most * b)) if n else 0 for _, n, t, b in rows], dtype=np.int64)
    counts = draw_counts(quotas, shards, seed) if len(rows) else np.zeros((shards, 0), np.int64)
    firsts, places = counts.cumsum(axis=0) - counts, counts.cumsum(axis=1) - counts
    drawn = [(rows[s][0], s, rows[s][3], k, int(counts[k].sum()), int(counts[k, s]), int(firsts[k, s]), int(places[k, s]))
             for k in range(shards) for s in range(len(rows)) if counts[k, s]]
    sources = F.broadcast(spark.createDataFrame(
        [(*r[:3], lengths[r[0]]) for r in rows], "key string, source_size long, target double, length long"))
    runs = spark.createDataFrame(
        drawn, "key string, s long, blocks long, shard int, slots long, n long, first long, place long").select(
        "*", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(RUN))).alias("run"))
    picks = runs.repartition("key", "shard", "run").select(
        "*", F.explode(F.sequence("run", F.least(F.col("run") + RUN, F.col("n")) - 1)).alias("i"))
    turn = F.floor((F.col("first") + F.col("i")) / F.col("blocks"))
    order_seed = F.abs(F.xxhash64(F.lit(seed), "s", "turn"))
    picks = picks.withColumn("turn", turn).select(
        "key", "shard", "turn",
        permuted_column((F.col("first") + F.col("i")) % F.col("blocks"), "blocks", order_seed).alias("block"),
        permuted_column(F.col("place") + F.col("i"), "slots", F.abs(F.xxhash64(F.lit(seed), "shard"))).alias("slot"))
    size = F.col("length")
    parts = docs.where("size > 0").join(sources, "key").select(
        "doc_id", "key", "start", "size", "length", F.explode(F.sequence(
            F.floor(F.col("start") / size), F.floor((F.col("start") + F.col("size") - 1) / size))).alias("block"))
    begin = F.greatest(F.col("block") * size, F.col("start"))
    end = F.least((F.col("block") + 1) * size, F.col("start") + F.col("size"))
    # a plan sees few rows before they are unfolded and would broadcast the picks
    spans = parts.join(picks.hint("merge"), ["key", "block"]).select(
        "shard", "slot", (begin - F.col("block") * size).alias("place"), "doc_id",
        (begin - F.col("start")).alias("from_word"), (end - F.col("start")).alias("to_word"), "turn", "key", "start")
    return Mix(docs.join(sources.drop("length"), "key"), spans)
