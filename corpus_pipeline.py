"""The text preparation pipeline: raw documents in, sharded training text out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.llm import stages
from reelcast.llm.jobs import table
from reelcast.session import cut_lineage

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near documents", stages.drop_near_documents),
    ("benchmark passages", stages.drop_contaminated),
    ("source mixture", stages.mix_to_weights),
    ("shards", stages.place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored and read again by the next."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
