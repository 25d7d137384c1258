"""Scalar rules: watch ratings, implicit ratings, genres, arms, popularity, validation."""

import pytest
from pyspark.sql import functions as F

from reelcast.functions.arms import arm_of
from reelcast.functions.jsondoc import genre_list, parse_object, field
from reelcast.operators import documents, features, interactions, serving


def test_watch_minutes_rule(spark):
    df = spark.createDataFrame([(m,) for m in [0, 3, 15, 30, 60, 100, 19, 20, 21]], "m long")
    got = [r[0] for r in df.select(interactions.minutes_to_rating(F.col("m"))).collect()]
    assert got == [1, 2, 2, 3, 4, 5, 2, 2, 3]


def test_implicit_rating_with_runtime(spark):
    df = spark.createDataFrame([(m, 100.0) for m in [0, 10, 20, 45, 70, 90]], "m long, rt double")
    rating, method = interactions.implicit_rating(F.col("m"), F.col("rt"))
    got = df.select(rating, method).collect()
    assert [r[0] for r in got] == [1, 1, 2, 3, 4, 5]
    assert [r[1] for r in got] == ["none"] + ["share"] * 5


def test_implicit_rating_without_runtime(spark):
    df = spark.createDataFrame([(m, rt) for m, rt in [(5, 0.0), (20, 0.0), (45, None), (90, float("nan"))]],
                               "m long, rt double")
    rating, method = interactions.implicit_rating(F.col("m"), F.col("rt"))
    got = df.select(rating, method).collect()
    assert [r[0] for r in got] == [2, 3, 4, 5]
    assert {r[1] for r in got} == {"minutes"}


@pytest.mark.parametrize("doc,expected", [
    ('{"genres": ["Drama", "War"]}', ["Drama", "War"]),
    ('{"genres": "[\'A\', \'B\']"}', ["A", "B"]),
    ('{"genres": "Romance, Action"}', ["Romance", "Action"]),
    ('{"genres": "[]"}', []),
    ('{"genres": ""}', []),
    ('{"genres": null}', []),
    ('{"genres": 7}', []),
    ('{}', []),
])
def test_genre_list(spark, doc, expected):
    df = spark.createDataFrame([(doc,)], "doc string")
    got = df.select(genre_list(field(parse_object(F.col("doc")), "genres"))).first()[0]
    assert got == expected


def test_arm_by_md5_parity(spark):
    df = spark.createDataFrame([(str(i),) for i in [1, 2, 3, 4, 5, 12345]], "u string")
    assert [r[0] for r in df.select(arm_of(F.col("u"))).collect()] == ["B", "A", "B", "A", "B", "B"]


def test_popular_movies_order(spark):
    rows = [("u1", "m1", 5), ("u2", "m1", 4), ("u1", "m2", 2), ("u2", "m2", 3), ("u3", "m3", 5)]
    df = spark.createDataFrame(rows, "user_id string, movie_id string, rating int")
    got = [(r["rank"], r["movie_id"], r["score"]) for r in features.popular_movies(df).collect()]
    assert got == [(1, "m1", 9.0), (2, "m2", 5.0), (3, "m3", 5.0)]


def test_popular_mean_rounds_half_even(spark):
    # 40 ratings averaging 49/40 = 1.225 exactly
    rows = [("u%d" % i, "m", 2 if i < 9 else 1) for i in range(40)]
    df = spark.createDataFrame(rows, "user_id string, movie_id string, rating int")
    assert features.popular_movies(df).first()["mean_rating"] == pytest.approx(1.22)


def test_sequential_and_simultaneous_filters_differ(spark):
    # u1 has 5 rows, u2 has 2: removing u2 thins m2 below 3 only in the sequential filter
    rows = [("u1", "m1", 3), ("u1", "m2", 3), ("u1", "m3", 3), ("u1", "m4", 3), ("u1", "m5", 3),
            ("u2", "m2", 3), ("u2", "m3", 3), ("u3", "m2", 3), ("u3", "m3", 3), ("u3", "m1", 3),
            ("u3", "m4", 3), ("u3", "m5", 3)]
    df = spark.createDataFrame(rows, "user_id string, movie_id string, rating int")
    seq = {(r[0], r[1]) for r in interactions.sparse_filter_sequential(df, 5, 3).collect()}
    sim = {(r[0], r[1]) for r in interactions.smart_filter(df, 3).collect()}
    assert ("u1", "m2") not in seq and ("u1", "m2") in sim


def test_user_document_rules(spark):
    # documents made up for the test
    docs = [("user_1", '{"id": "1", "age": 30, "gender": "M", "occupation": "x", "zip_code": "12345"}'),
            ("user_2", '{"id": 3, "age": "unknown", "gender": "f ", "zip_code": "1234"}'),
            ("user_3", '{"age": 150, "gender": "", "occupation": "y", "zip_code": "12345-6789"}'),
            ("user_4", '{"id": "4", "age": -2}'),
            ("user_5", '{"id": "5"')]
    df = spark.createDataFrame([(k, None, d) for k, d in docs], "doc_key string, fetched_at timestamp_ntz, doc string")
    got = {r["entity_id"]: (r["is_valid"], r["errors"], r["warnings"])
           for r in documents.validate_user_docs(df).collect()}
    assert got["1"] == (True, [], [])
    assert got["2"] == (False, ["invalid age", "id mismatch"], ["missing occupation", "unusual gender", "unusual zip"])
    assert got["3"] == (False, ["missing id"], ["unusual age"])
    assert got["4"][1] == ["invalid age"]
    assert got["5"] == (False, ["no document"], [])
    dims = {r["user_id"]: r for r in documents.user_dimension(df).collect()}
    assert dims["2"]["age"] is None and dims["3"]["age"] == 150 and "5" not in dims


def test_request_validation(spark):
    rows = [(1, " 007 ", None, {}), (2, "-3", "5", {}), (3, "12", "101", {"n": "101"}),
            (4, "12", " 15", {"n": " 15", "debug": "1"}), (5, "1" * 22, None, {}), (6, "4.0", None, {}),
            (7, "9", "ten", {})]
    df = spark.createDataFrame(rows, "req_id long, raw_user_id string, raw_n string, params map<string,string>")
    got = {r["req_id"]: (r["user_id"], r["n"], r["error_code"], r["warning"])
           for r in serving.validate_requests(df).collect()}
    assert got[1] == (7, 20, None, None)
    assert got[2][2] == "INVALID_USER_ID"
    assert got[3] == (12, 101, "INVALID_PARAMETER", None)
    assert got[4] == (12, 15, None, "UNEXPECTED_PARAMETERS")
    assert got[5][2] == "INVALID_USER_ID" and got[6][2] == "INVALID_USER_ID"
    assert got[7] == (9, None, "INVALID_PARAMETER", None)
