"""Distributed ranks, splits and all-item scoring against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelcast.operators import ranking, scoring


def _table(spark, n=500, parts=7):
    rnd = random.Random(3)
    rows = [(f"u{rnd.randrange(60)}", f"m{i}", rnd.randrange(1, 6), rnd.randrange(10_000)) for i in range(n)]
    return spark.createDataFrame(rows, "user_id string, movie_id string, rating int, t long").repartition(parts)


def test_global_rank_matches_row_number(spark):
    df = _table(spark)
    got = {r["movie_id"]: r["rank0"] for r in ranking.global_rank(df, ["t", "movie_id"]).collect()}
    w = Window.orderBy("t", "movie_id")
    want = {r["movie_id"]: r["r"] - 1 for r in df.select("movie_id", F.row_number().over(w).alias("r")).collect()}
    assert got == want


def test_temporal_split_sizes_and_order(spark):
    df = _table(spark).withColumn("timestamp", F.timestamp_seconds("t").cast("timestamp_ntz"))
    out = ranking.temporal_split(df, 0.2).collect()
    train = [r for r in out if r["split"] == "train"]
    test = [r for r in out if r["split"] == "test"]
    assert len(train) == 400 and len(test) == 100
    assert max((r["timestamp"], r["user_id"], r["movie_id"]) for r in train) < \
        min((r["timestamp"], r["user_id"], r["movie_id"]) for r in test)


def test_random_split_exact_and_stable(spark):
    a = {(r[0], r[1]): r[-1] for r in ranking.random_split(_table(spark, parts=3), 0.2, 42).collect()}
    b = {(r[0], r[1]): r[-1] for r in ranking.random_split(_table(spark, parts=9), 0.2, 42).collect()}
    assert a == b
    assert sum(v == "train" for v in a.values()) == 400


@pytest.mark.parametrize("items_per_block", [50_000, 4])
def test_top_n_all_items_matches_brute_force(spark, monkeypatch, items_per_block):
    monkeypatch.setattr(scoring, "SCORES_AT_ONCE", 12)
    monkeypatch.setattr(scoring, "ITEMS_PER_BLOCK", items_per_block)
    rnd = np.random.default_rng(0)
    users = [(f"u{i}", float(rnd.normal()), [float(x) for x in rnd.normal(size=3)], [f"m{j}" for j in range(i)])
             for i in range(7)]
    items = [(f"m{j}", float(rnd.normal()), [float(x) for x in rnd.normal(size=3)]) for j in range(11)]
    items.append(("m99", items[0][1], items[0][2]))  # exact tie with m0
    u = spark.createDataFrame(users, "user_id string, bias double, factors array<double>, seen array<string>")
    i = spark.createDataFrame(items, "movie_id string, bias double, factors array<double>")
    got = scoring.top_n_all_items(u.drop("seen"), i, 3.0, n=5).collect()
    got_seen = scoring.top_n_all_items(u, i, 3.0, n=5).collect()
    for (uid, bu, pu, seen) in users:
        scored = sorted(((-(3.0 + bu + bi + float(np.dot(pu, qi))), mid) for mid, bi, qi in items))
        want = [m for _, m in scored[:5]]
        assert [r["movie_id"] for r in sorted((r for r in got if r["user_id"] == uid), key=lambda r: r["rank"])] == want
        unseen = [m for _, m in scored if m not in seen][:5]
        mine = sorted((r for r in got_seen if r["user_id"] == uid), key=lambda r: r["rank"])
        assert [r["movie_id"] for r in mine] == unseen
        assert [r["rank"] for r in mine] == list(range(1, len(unseen) + 1))


def test_pool_lists(spark):
    users = spark.createDataFrame([("a",), ("b",)], "user_id string")
    pool = spark.createDataFrame([(k, f"m{k}") for k in range(1, 6)], "rank int, movie_id string")
    whole = scoring.pool_lists(users, pool, n=20).collect()
    assert sorted((r["user_id"], r["rank"], r["movie_id"]) for r in whole if r["user_id"] == "a") == \
        [("a", k, f"m{k}") for k in range(1, 6)]
    drawn = scoring.pool_lists(users, pool, n=3).collect()
    assert len(drawn) == 6 and len({(r["user_id"], r["movie_id"]) for r in drawn}) == 6


@pytest.mark.parametrize("values,expected", [
    ([3.0, 1.0, 2.0], 2.0), ([4.0, 1.0, 3.0, 2.0], 2.5), ([5.0], 5.0), ([], None), ([1.0, None, 1.0, 9.0], 1.0)])
def test_exact_median(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert ranking.exact_median(df, "x").first()["median"] == expected


def test_lists_do_not_depend_on_how_many_scores_are_held(monkeypatch):
    import tracemalloc

    import numpy as np
    import pandas as pd

    from reelcast.operators import scoring

    rnd, users, movies = np.random.default_rng(5), 900, 4000
    u = pd.DataFrame({"user_id": [f"u{k}" for k in range(users)], "bias": rnd.random(users), "factors": list(rnd.random((users, 3))),
                      "seen": [[f"m{k}"] for k in range(users)]})
    m = pd.DataFrame({"movie_id": [f"m{k}" for k in range(movies)], "bias": rnd.random(movies), "factors": list(rnd.random((movies, 3)))})
    rank = scoring._block_top_n(5, 3.0, 0.0, 0.0, False)
    tracemalloc.start()
    lists = rank(u, m)
    assert tracemalloc.get_traced_memory()[1] < 60e6
    tracemalloc.stop()
    monkeypatch.setattr(scoring, "SCORES_AT_ONCE", 10_000)
    pd.testing.assert_frame_equal(lists, rank(u, m))
