"""Outcomes per model version on records made up for the test."""

from datetime import datetime, timedelta

from reelcast.operators.serving import model_version_outcomes
from reelcast.sources.tables import SCHEMAS

T = datetime(2026, 1, 5)


def test_outcomes(spark):
    def served(k, user, items, latency, version):
        return (f"r{k}", T, user, [(i, 0.5) for i in items], latency, version, None)

    rows = [served(1, "u", ["a", "a", "b", None], 10, "v1"), served(1, "u", ["a", "a", "b", None], 10, "v1"), served(2, "w", ["a", "c"], 30, "v1"),
            served(3, "u", [], 5, "unknown")]
    watches = [("u", "a", T + timedelta(days=7)), ("u", "b", T + timedelta(days=7, microseconds=1)), ("w", "a", T), ("w", "c", T - timedelta(seconds=1))]
    cards = [(v, T, None, None, metrics, None, None) for v, metrics in (("v1", '{"rmse": 0.8}'), ("v2", '{"rmse": 1}'), ("unknown", '{"rmse": "0.9"}'))]
    found = model_version_outcomes(spark.createDataFrame(rows, SCHEMAS["served_lists"]),
                                   spark.createDataFrame(watches, "user_id string, movie_id string, first_watch timestamp_ntz"),
                                   spark.createDataFrame(cards, SCHEMAS["model_cards"]))
    assert {tuple(r) for r in found.collect()} == {("v1", 2, 2, 5, 3, 60.0, 20.0, 0.8), ("unknown", 1, 1, 0, 0, 0.0, 5.0, None)}
