"""Pipeline stages: functions of ``(spark, docs, data_dir)``.

``docs`` has the columns of the ``documents`` table; every stage but the last
returns the same columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast.llm.components import small_side
from reelcast.llm.decontaminate import benchmark_hits, is_contaminated
from reelcast.llm.jobs import table, toxicity_lexicon
from reelcast.llm.mixing import mix_sources
from reelcast.llm.near_documents import near_documents
from reelcast.llm.sharding import shard_documents
from reelcast.llm.toxicity import score_toxicity
from reelcast.llm.words import split_words
from reelcast.session import cut_lineage


def _row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a hash of the whole row under a name it does not use yet."""
    name = "row_key"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.xxhash64(*docs.columns)), name


def _without(keyed: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose key is not among the ``doc_id`` of ``dropped``."""
    keys = cut_lineage(dropped.select(F.col("doc_id").alias(key)).distinct())
    return keyed.join(small_side(keys), key, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity lexicon scores at one half or more."""
    keyed, key = _row_key(docs)
    scores = score_toxicity(keyed.select(F.col(key).alias("doc_id"), "text"), toxicity_lexicon(spark, docs, data_dir))
    return _without(keyed, key, scores.where("score >= 0.5")).select(*docs.columns)


def drop_near_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component, and one of each set of equal rows."""
    keyed, key = _row_key(docs)
    groups = cut_lineage(near_documents(keyed.select(F.col(key).alias("doc_id"), "text")))
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1")
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    once = _without(keyed, key, dropped.union(repeated.select("doc_id")))
    again = keyed.join(small_side(cut_lineage(repeated.select(F.col("doc_id").alias(key)))), key, "left_semi")
    return once.union(again.dropDuplicates([key])).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark passages."""
    keyed, key = _row_key(docs)
    hits = benchmark_hits(keyed.select(F.col(key).alias("doc_id"), "text"), table(spark, data_dir, "benchmark"))
    return _without(keyed, key, hits.where(is_contaminated(F.col("n_hit"), F.col("n_words")))).select(*docs.columns)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text that were taken, with the white space between them."""
    for batch in batches:
        taken, at = [], 0
        parts = batch.column(1).to_pylist()
        for words in split_words(batch.column(0)):
            for first in words.bounds[:-1].tolist():
                cut = [words.data[words.starts[first + p["from_word"]]: words.ends[first + p["to_word"] - 1]].tobytes()
                       for p in parts[at]]
                taken.append(b"\n".join(cut).decode())
                at += 1
        yield pa.RecordBatch.from_arrays([pa.array(taken, pa.string()), *batch.columns[2:]], ["text", *batch.schema.names[2:]])


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixture as documents: a row for each time a document is read, holding the words taken then.

    Rows keep the other columns of their document, ``n_chars`` follows the text.
    A document that the mixture does not take is left out; repeated rows are
    read as often as they occur.
    """
    keyed, key = _row_key(docs)
    spans = mix_sources(keyed.select(F.col(key).alias("doc_id"), "source", "text")).spans
    # blocks that follow each other join without a break
    order = Window.partitionBy("doc_id", "start", "turn").orderBy("from_word")
    opens = F.coalesce((F.lag("to_word").over(order) != F.col("from_word")).cast("int"), F.lit(1))
    joined = spans.withColumn("opens", opens).withColumn("part", F.sum("opens").over(order)).groupBy(
        "doc_id", "start", "turn", "part").agg(F.min("from_word").alias("from_word"), F.max("to_word").alias("to_word"))
    turns = joined.groupBy("doc_id", "start", "turn").agg(
        F.array_sort(F.collect_list(F.struct("from_word", "to_word"))).alias("parts")).select(
        F.col("doc_id").alias(key), "parts")
    others = [c for c in docs.columns if c != "text"]
    rows = keyed.dropDuplicates([key]).join(turns, key).select("text", "parts", *others)
    kinds = dict(docs.dtypes)
    mixed = rows.mapInArrow(_parts, ", ".join(["text string", *(f"`{c}` {kinds[c]}" for c in others)]))
    if "n_chars" in others:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(kinds["n_chars"]))
    return mixed.select(*docs.columns)


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with each row's ``shard`` and its ``slot`` there, for 40 shards of nearly equal bytes."""
    keyed, key = _row_key(docs.drop("shard", "slot"))
    places = shard_documents(keyed.select(F.col(key).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(key), "shard", "slot")
    return keyed.dropDuplicates([key]).join(places, key).drop(key)
