"""Jobs over a data folder: each takes the session and the folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.bpe import decode_ids, encode_texts
from reelcast.llm.decontaminate import benchmark_hits, is_contaminated
from reelcast.llm.divergence import source_divergence
from reelcast.llm.language_model import score_texts, train
from reelcast.llm.license_texts import LICENSE_TEXTS
from reelcast.llm.licenses import license_matches
from reelcast.llm.lines import repeated_lines
from reelcast.llm.manifest import build_manifest, prove_rows, row_digest
from reelcast.llm.mixing import mix_sources
from reelcast.llm.near_documents import near_documents
from reelcast.llm.passages import shared_passages
from reelcast.llm.sharding import shard_documents
from reelcast.llm.top_k import top_k
from reelcast.llm.toxicity import Lexicon, learn_lexicon, score_toxicity

# Toxicity is learned from at most this many labelled documents, half of them toxic.
LABELLED_ROWS = 12_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_documents(table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the source mixture takes."""
    return mix_sources(table(spark, data_dir, "documents")).taken().drop("source")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, for 40 shards of nearly equal bytes."""
    return shard_documents(table(spark, data_dir, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def _remainder() -> Column:
    """Documents are held out by the remainder of their id's checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def toxicity_lexicon(spark: SparkSession, documents: DataFrame, data_dir: str) -> Lexicon:
    """Lexicon learned from the labelled documents that are not held out."""
    labels = table(spark, data_dir, "labels").where(_remainder() != 0).where("toxic in (0, 1)").select("doc_id", "toxic")
    chosen = [labels.where(F.col("toxic") == k).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(LABELLED_ROWS // 2)
              for k in (0, 1)]
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    return learn_lexicon(rows, LABELLED_ROWS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with a fifth of the labels held out."""
    documents = table(spark, data_dir, "documents")
    scores = score_toxicity(documents, toxicity_lexicon(spark, documents, data_dir))
    return scores.select("doc_id", F.coalesce(_remainder() == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items, and of which."""
    hits = benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of all documents to keep so that near-duplicate lines stay once."""
    return repeated_lines(table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licence texts and notices in all documents."""
    known = spark.createDataFrame(LICENSE_TEXTS, "license_id string, text string")
    return license_matches(table(spark, data_dir, "documents"), known)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, exactly or nearly."""
    return shared_passages(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of the four fifths that are not held out."""
    documents = table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder() == 1, F.lit(False))
    model = train(documents.where(~held_out))
    return score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every text's byte-pair tokens and of what they decode to.

    Two tokenizer versions, or two runs, agree on a corpus if these rows do. The
    tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = decode_ids(encode_texts(table(spark, data_dir, "documents").select("doc_id", "text"), file).drop("text"), file)
    return rows.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and which terms each one overuses."""
    return source_divergence(table(spark, data_dir, "documents"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document against the corpus manifest, with half of them altered.

    Documents whose id has an even checksum claim the digest of their text without
    line breaks, so the manifest must refuse exactly those that have any.
    """
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proofs = prove_rows(build_manifest(table(spark, data_dir, "documents"), row_digest(text=text)))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
