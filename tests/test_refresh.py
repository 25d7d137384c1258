"""Jobs that carry state: repeated deliveries, linked responses, retraining decisions.

All log lines are made up for the tests.
"""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelcast.operators import drift as dr
from reelcast.operators.documents import movie_dimension
from reelcast.operators.serving import feedback_records, response_records
from reelcast.plans import refresh
from reelcast.plans.layers import silver_frames
from reelcast.sources.tables import SCHEMAS

MONDAY = dt.datetime(2026, 1, 5)


def lines(spark, rows):
    return spark.createDataFrame([(k, 0, at, text) for k, at, text in rows], SCHEMAS["log_lines"])


def made_up_log(n=600):
    rng, rows = random.Random(4), []
    for k in range(n):
        at = MONDAY + dt.timedelta(minutes=rng.randint(0, 50_000))
        user, movie = rng.randint(1, 12), rng.choice("abcdefg")
        text = f"GET /data/m/{movie}/{rng.randint(1, 90)}.mpg" if k % 4 else f"GET /rate/{movie}={rng.randint(1, 5)}"
        rows.append((k, at, f"{at.isoformat()},{user},{text}" if k % 50 else "no event"))
    return rows


def files(root):
    return sorted((str(p), p.stat().st_mtime_ns) for p in Path(root).rglob("*") if p.is_file())


def test_refresh_equals_one_build_and_repeats_change_nothing(spark, tmp_path):
    rows = made_up_log()
    lines(spark, rows).write.parquet(f"{tmp_path}/in/log_lines.parquet")
    spark.createDataFrame([("a", MONDAY, '{"id": "a", "title": "A"}')], SCHEMAS["movie_docs"]).write.parquet(f"{tmp_path}/in/movie_docs.parquet")
    found = refresh.incremental_refresh(spark, f"{tmp_path}/in", cut="2026-01-20 00:00:00", out_dir=f"{tmp_path}/out")
    after = {tuple(r)[:5]: r.change for r in found.collect()}
    assert set(after) == {tuple(r) for r in silver_frames(spark, f"{tmp_path}/in")[1].collect()}

    early = [r for r in rows if r[1] < dt.datetime(2026, 1, 20)]
    lines(spark, early).write.parquet(f"{tmp_path}/early/log_lines.parquet")
    before = {tuple(r)[:2]: tuple(r)[2:] for r in silver_frames(spark, f"{tmp_path}/early")[1].collect()}
    for row, change in after.items():
        assert change == ("new" if row[:2] not in before else "same" if before[row[:2]] == row[2:] else "changed")
    assert len(set(after.values())) > 1

    stored = files(f"{tmp_path}/out")
    late = lines(spark, [r for r in rows if r[1] >= dt.datetime(2026, 1, 20)])
    movies = movie_dimension(spark.read.parquet(f"{tmp_path}/in/movie_docs.parquet"))
    refresh.refresh_layers(spark, late, movies, f"{tmp_path}/out")
    assert files(f"{tmp_path}/out") == stored


def test_first_delivery_without_events(spark, tmp_path):
    lines(spark, made_up_log(80)).write.parquet(f"{tmp_path}/log_lines.parquet")
    spark.createDataFrame([], SCHEMAS["movie_docs"]).write.parquet(f"{tmp_path}/movie_docs.parquet")
    found = refresh.incremental_refresh(spark, str(tmp_path), cut="2020-01-01 00:00:00", out_dir=f"{tmp_path}/out").collect()
    assert found and {r.change for r in found} == {"new"}


def test_responses_follow_the_latest_recommendation(spark):
    rng = random.Random(8)

    def time():
        return MONDAY + dt.timedelta(hours=rng.randint(0, 30))

    shown = [(k, time(), f"u{rng.randint(0, 2)}", rng.randint(1, 20), rng.choice("ab")) for k in range(60)]
    rated = [(100 + k, time(), f"u{rng.randint(0, 3)}", rng.choice("abc"), rng.randint(1, 5)) for k in range(80)]
    watched = [(u, m, time(), 7) for u in ("u0", "u1", "u3") for m in "ab"]
    records = response_records(
        spark.createDataFrame(watched, "user_id string, movie_id string, first_watch timestamp_ntz, minutes long"),
        spark.createDataFrame(rated, "msg_offset long, ts timestamp_ntz, user_id string, movie_id string, rating int"),
        spark.createDataFrame(shown, "msg_offset long, ts timestamp_ntz, user_id string, position int, movie_id string"))

    def session(user, movie, at):
        before = [(ts, k) for k, ts, u, _, m in shown if (u, m) == (user, movie) and ts <= at]
        return str(max(before)[1]) if before else None

    want = [("rate", u, m, ts, session(u, m, ts), None, float(r)) for _, ts, u, m, r in rated]
    want += [("watch", u, m, ts, session(u, m, ts), float(n), None) for u, m, ts, n in watched]
    got = [(r.interaction_type, r.user_id, r.movie_id, r.timestamp, r.session_id, r.watch_duration_minutes, r.rating_value) for r in records.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert records.where("(session_id is null) <> (model is null)").count() == 0
    assert feedback_records(records).count() == sum(w[0] == "rate" and w[4] is not None for w in want)


def week(k):
    return (MONDAY + dt.timedelta(weeks=k)).date()


def test_decisions_carry_the_baseline():
    calm, ratings, users, movies = (0.5, 0.5, 0.0), (0.04, 0.5, 0.0), (0.5, 0.04, 0.0), (0.5, 0.5, 0.1)
    tests = {(week(1), week(2)): calm, (week(1), week(4)): ratings, (week(4), week(5)): calm, (week(4), week(6)): users,
             (week(6), week(7)): movies, (week(7), week(8)): calm}
    runs = refresh.retraining_decisions([week(k) for k in (4, 2, 1, 5, 6, 7, 8)], tests)
    assert [(r[0], r[1], r[5]) for r in runs] == [
        (week(1), None, True), (week(2), week(1), False), (week(4), week(1), True), (week(5), week(4), False),
        (week(6), week(4), True), (week(7), week(6), True), (week(8), week(7), False)]


def test_weekly_retraining_on_planted_weeks(spark, tmp_path):
    rng, rows = random.Random(2), []
    for k, high in enumerate([0.2, 0.2, 0.9, 0.9]):  # ratings shift in the third week
        rows += [(f"u{n % 100}", f"m{n % 40}", MONDAY + dt.timedelta(weeks=k, hours=n % 168), 5 if rng.random() < high else 2) for n in range(800)]
    rows.append(("u1", "m1", dt.datetime(1969, 5, 1), 1))
    table = spark.createDataFrame(rows, "user_id string, movie_id string, timestamp timestamp_ntz, rating int")
    runs = refresh.weekly_retraining(table, str(tmp_path)).orderBy("run_date").collect()
    assert [(r.run_date, r.baseline_date, r.retrain) for r in runs] == [
        (week(1), None, True), (week(2), week(1), False), (week(3), week(1), True), (week(4), week(3), False)]
    windows = [(str(week(0)), str(week(1))), (str(week(2)), str(week(3)))]
    assert runs[2].rating_p == pytest.approx(dr.rating_drift_ks(table, *windows).first().p_value)
    assert runs[2].activity_p == pytest.approx(dr.activity_drift_ks(table, *windows).first().p_value)
    assert runs[2].popularity_psi == pytest.approx(dr.popularity_drift(table, *windows).first().psi)
    stored = spark.read.parquet(f"{tmp_path}/baselines/*")
    assert stored.select("sample").distinct().count() == 3


def test_grouped_psi_equals_the_binned_one(spark):
    rng = random.Random(6)
    base, recent = ([(1, v, rng.randint(1, 30)) for v in range(top)] for top in (23, 31))
    tables = [spark.createDataFrame(side, "g int, value long, n long") for side in (base, recent)]
    assert dr.psi_by_group(*tables, ["g"]).first().psi == pytest.approx(dr.psi_bins(*(t.drop("g") for t in tables)).agg(F.first("psi")).first()[0])
