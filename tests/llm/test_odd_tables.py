"""Every operator and every pipeline stage on empty tables and on odd rows.

The odd table holds nulls in every column, empty and blank texts, a very long
text, repeated rows and further columns named like those that the operators make
themselves. All texts are made up for the tests.
"""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelcast.llm.top_k import top_k

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
CLASHING = ["size", "key", "row", "line", "row_key", "set_id", "_id", "_dropped", "shard", "slot", "kept", "window", "items", "start"]
LICENCE = "You may use this work freely."


def odd_rows():
    rng = np.random.default_rng(11)
    long = " ".join(f"word{w}" for w in rng.integers(0, 3000, 60_000))
    shared = " ".join(f"part{w}" for w in rng.integers(0, 900, 80))
    rows = [(1, long, "en", "web"), (2, "", "en", "web"), (3, None, None, None), (4, " \n\t ", "en", "web"), (5, "word", "en", None),
            (6, f"{shared} end", "de", "books"), (7, f"{shared} other", "de", "books"), (7, f"{shared} other", "de", "books"),
            (None, "no id here", "en", "web"), (8, LICENCE, None, "web"), (9, "\U0010FFFF \U0001F600 ?", "en", "web"), (9, "second text", "en", "web")]
    return [(*r, None if r[1] is None else len(r[1])) for r in rows]


@pytest.fixture(scope="module")
def plain(spark):
    return spark.createDataFrame(odd_rows(), COLUMNS)


@pytest.fixture(scope="module")
def crowded(plain):
    return plain.select("*", *(F.lit(k).alias(name) for k, name in enumerate(CLASHING)))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1, 0), (5, None, None), (None, 0, 1), (9, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, "second text"), (2, None), (None, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def known(spark):
    return spark.createDataFrame([("free", LICENCE), ("none", None)], "license_id string, text string")


def test_vectors(spark):
    rows = [(0, [1.0, 0.5]), (1, [1.0, 0.5]), (1, [1.0, 0.5]), (2, []), (3, None), (4, [1.0, None]), (5, [float("inf"), 1.0]), (None, [0.25, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("*", F.lit(1).alias("row"), F.lit(2).alias("v"), F.lit(3).alias("q"))
    found = top_k(table, F.col("vec_id") % 50 == 0).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [(0, 1, 1, 81920), (0, 2, 1, 81920), (0, 3, None, 16384)]
    assert top_k(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages(spark, crowded, data_dir, stage):
    kept = stage(spark, crowded, data_dir)
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert kept.dtypes == crowded.dtypes
    assert kept.count() > 0
    assert stage(spark, crowded.limit(0), data_dir).count() == 0


def test_stages_drop_only_what_they_are_for(spark, plain, data_dir):
    toxic, near, benchmark = (s for _, s in corpus_pipeline.STAGES[:3])
    rows = Counter(map(str, plain.collect()))
    assert Counter(map(str, toxic(spark, plain, data_dir).collect())) == rows  # two labels teach no term
    left = near(spark, plain, data_dir)
    assert left.count() == 10 and left.where("doc_id in (6, 7)").count() == 1
    gone = rows - Counter(map(str, benchmark(spark, plain, data_dir).collect()))
    assert sum(gone.values()) == 1 and "second text" in next(iter(gone))
