"""Log-line parsing: hand-written lines with odd forms, and the reference SQL."""

import datetime as dt

import pytest

from oracle import assert_same, duck
from reelcast.operators.events import classify_lines, recommendation_impressions, request_events, parse_events
from reelcast.plans import stream_events, stream_events_sql, watch_through

# Lines written for the test, in the stream's TIME,USER,REST grammar.
LINES = [
    (1, "2024-01-01T10:00:00,7,GET /data/m/m12/3.mpg"),
    (2, "2024-01-01T10:01:00,7,GET /rate/m12=4"),
    (3, "2024-01-01T10:02:00,7,GET /rate/m12=10"),
    (4, "2024-01-01T10:03:00,7,GET /rate/m12=7"),
    (5, "2024-01-01T10:04:00,7,recommendation request host:8082, status 200, result: m1, m2, 137 ms"),
    (6, "not-a-time,7,GET /rate/m12=4"),
    (7, "2024-01-01T10:05:00,7"),
    (8, "  2024-01-01 10:06:00.5Z , 8 , GET /data/m/m 9 /12.mpg  "),
    (9, "2024-01-01T12:00:00+02:00,9,GET /rate/m3=4.5"),
    (10, "2024-01-01T10:07:00,9,recommendation request host:8082, status 500, result: , 20 ms"),
    (11, "2024-01-01T10:08:00,,GET /rate/m3=4"),
    (12, "2024-02-30T10:08:00,9,GET /rate/m3=4"),
    (13, "2024-01-01T10:09:00,9,heartbeat ok"),
    (14, "2024-01-01T10:10:00,9,recommendation request h, status 200, result: a, , a ,b"),
]


@pytest.fixture(scope="module")
def classified(spark):
    df = spark.createDataFrame(LINES, "msg_offset long, value string")
    return {r["msg_offset"]: r for r in classify_lines(df).collect()}


def test_kinds_and_reasons(classified):
    kinds = {k: (r["event_type"], r["reason"]) for k, r in classified.items()}
    assert kinds[1] == ("watch", None)
    assert kinds[2] == ("rating", None)
    assert kinds[3] == ("rating", None)
    assert kinds[4] == (None, "kind")
    assert kinds[5] == ("request", None)
    assert kinds[6] == (None, "time")
    assert kinds[7] == (None, "split")
    assert kinds[11] == (None, "split")
    assert kinds[12] == (None, "time")
    assert kinds[13] == (None, "kind")


def test_values(classified):
    assert classified[1]["movie_id"] == "m12" and classified[1]["minute"] == 3
    assert classified[2]["rating"] == 4
    assert classified[3]["rating"] == 1          # '=10' reads its first digit
    assert classified[9]["rating"] == 4          # '=4.5' reads 4
    assert classified[5]["status"] == 200 and classified[5]["response_ms"] == 137
    assert classified[5]["result_raw"] == "m1, m2"
    assert classified[10]["result_raw"] == "" and classified[10]["status"] == 500
    assert classified[8]["movie_id"] == "m 9" and classified[8]["user_id"] == "8"
    assert classified[8]["ts"] == dt.datetime(2024, 1, 1, 10, 6, 0, 500000)
    assert classified[9]["ts"] == dt.datetime(2024, 1, 1, 10, 0, 0)  # +02:00 applied


def test_impressions_keep_duplicates_and_positions(spark):
    df = spark.createDataFrame(LINES, "msg_offset long, value string")
    imps = recommendation_impressions(request_events(parse_events(df)))
    got = sorted((r["msg_offset"], r["position"], r["movie_id"]) for r in imps.collect())
    assert got == [(5, 1, "m1"), (5, 2, "m2"), (14, 1, "a"), (14, 2, "a"), (14, 3, "b")]


def test_accepted_and_rejected_cover_input(spark, data_root):
    d = f"{data_root}/odd"
    total = stream_events.lines(spark, d).count()
    assert stream_events.parse_log_lines(spark, d).count() + stream_events.line_rejects(spark, d).count() == total


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job", [
    ("PARSED_EVENTS_SQL", stream_events.parse_log_lines),
    ("LINE_REJECTS_SQL", stream_events.line_rejects),
    ("IMPRESSIONS_SQL", stream_events.recommendation_impressions),
    ("WATCH_SUMMARY_SQL", stream_events.watch_summary),
    ("LATEST_RATINGS_SQL", stream_events.latest_ratings),
    ("WATCH_THROUGH_BY_ARM_SQL", watch_through.watch_through_by_arm),
    ("WEEKLY_WATCH_THROUGH_SQL", watch_through.weekly_watch_through),
    ("SAMPLED_WATCH_THROUGH_SQL", watch_through.sampled_watch_through),
    ("WATCH_THROUGH_INSIGHTS_SQL", watch_through.watch_through_insights),
])
def test_against_reference_sql(spark, data_root, scale, name, job):
    d = f"{data_root}/{scale}"
    assert_same(job(spark, d), duck(d), getattr(stream_events_sql, name))
