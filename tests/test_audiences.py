"""Overlapping audiences against a plain count."""

from itertools import permutations

import pytest

from reelcast.operators.audiences import shared_audiences


@pytest.mark.parametrize("block_movies", [2, 128])
def test_equals_plain_count(spark, block_movies):
    lists = {"all": "abcdefghi", "u": "abc", "v": "ab", "w": "cdi", "x": "z", None: "ab"}
    rows = [(user, movie, 1.0) for user, movies in lists.items() for movie in movies]
    table = spark.createDataFrame(rows + rows[:4] + [("u", None, 1.0)], "user_id string, movie_id string, rating double")
    audience = {m: {u for u, movies in lists.items() if u and m in movies} for m in "abcdefghiz"}
    expected = []
    for movie in audience:
        others = [(-len(audience[movie] & audience[b]) / len(audience[movie] | audience[b]), b)
                  for a, b in permutations(audience, 2) if a == movie and audience[a] & audience[b]]
        expected += [(movie, k + 1, b, len(audience[movie] & audience[b]), -s) for k, (s, b) in enumerate(sorted(others)[:4])]
    assert sorted(tuple(r) for r in shared_audiences(table, 4, block_movies).collect()) == expected
    assert shared_audiences(table.limit(0), 4).count() == 0
