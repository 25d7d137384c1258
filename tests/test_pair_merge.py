"""How watches and ratings of the stream become one row per pair."""

from datetime import datetime

from reelcast.operators.interactions import merge_watch_ratings


def test_watches_are_counted_without_sorting_them(spark, capsys):
    at = datetime(2026, 1, 5, 10)
    rows = [("watch", at, "u1", "m1", 0, None), ("watch", at.replace(hour=11), "u1", "m1", None, None),
            ("rating", at, "u1", "m1", None, 2), ("rating", at.replace(hour=12), "u1", "m1", None, 4),
            ("watch", at, "u2", "m1", 3, None), ("rating", at, "u3", "m1", None, 5), ("request", at, "u4", None, None, None)]
    events = spark.createDataFrame(rows, "event_type string, ts timestamp_ntz, user_id string, movie_id string, minute int, rating int")
    plans = []

    def keep(df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return df

    merged = sorted(tuple(r) for r in merge_watch_ratings(events, keep).collect())
    assert merged == [("u1", "m1", 1, at.replace(hour=11), 4), ("u2", "m1", 1, at, 1)]
    counting = [line for line in plans[0].splitlines() if "partial_count(minute" in line]
    assert counting and all("HashAggregate" in line for line in counting)
