"""Cache refresh, strict gate, damaged files and the daily watch-through series.

All documents and events are made up for the tests.
"""

import datetime as dt
import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelcast.operators import documents as docs
from reelcast.plans import experiments, refresh
from reelcast.sources.files import scan_health, scan_health_by_date
from reelcast.sources.tables import SCHEMAS

GOOD = {"id": "m", "title": "M", "genres": ["Drama"], "year": 1999, "rating": 7.5, "director": "D", "runtime": 94}


@pytest.mark.parametrize("change, valid, strict", [
    ({}, True, True), ({"runtime": "94"}, True, True), ({"year": 1999.9}, True, True), ({"year": 2028}, True, True),
    ({"year": 2029}, True, False), ({"runtime": 29}, True, False), ({"runtime": 601}, True, False), ({"genres": []}, True, False),
    ({"genres": "Drama"}, True, True), ({"director": None}, True, False), ({"rating": None}, True, False),
    ({"runtime": "94 min"}, False, False), ({"year": 1887}, False, False), ({"year": "1999.5"}, False, False), ({"rating": 10.5}, False, False),
    ({"genres": 7}, False, False), ({"title": ""}, False, False), ({"id": "other"}, False, False), ({"id": None}, False, False)])
def test_strict_movie_checks(spark, change, valid, strict):
    row = docs.strict_movie_checks(spark.createDataFrame([("m", json.dumps(GOOD | change))], "movie_id string, doc string"), "2026-03-02").first()
    assert (row.is_valid, row.strict_valid) == (valid, strict)


def test_unreadable_documents_fail_the_gate(spark):
    table = spark.createDataFrame([("m", None), ("m", "{"), ("m", "[]")], "movie_id string, doc string")
    assert docs.strict_movie_checks(table, "2026-03-02").where("is_valid or strict_valid").count() == 0


def test_age_rules(spark):
    ages = {-3: (False, True), -0.5: (False, True), 12.9: (True, True), 13: (True, False), 120: (True, False), 120.5: (True, True)}
    rows = [(f"user_{k}", json.dumps({"id": str(k), "age": age, "gender": "F", "occupation": "x", "zip_code": "12345"})) for k, age in enumerate(ages)]
    found = docs.validate_user_docs(spark.createDataFrame(rows, "doc_key string, doc string")).orderBy("entity_id").collect()
    assert [(r.is_valid, r.warnings == ["unusual age"]) for r in found] == list(ages.values())


def test_cache_sync(spark, tmp_path):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    text = "2026-01-10T10:00:00,{},GET /data/m/{}/1.mpg"
    lines = [(k, 0, early, text.format(user, movie)) for k, (user, movie) in enumerate([(1, "a"), (1, "b"), (2, "c"), (2, "a")])]
    tables = {"log_lines": lines, "movie_docs": [("a", early, "old"), ("b", late, "{}"), ("unused", late, "{}"), ("kept", early, None)],
              "user_docs": [("user_1", late, "{}"), ("user_3", late, "{}")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {tuple(r) for r in refresh.metadata_cache_sync(spark, str(tmp_path), out_dir=f"{tmp_path}/out").collect()}
    assert found == {("movie", "a", "old", False), ("movie", "kept", None, False), ("movie", "b", "{}", True), ("user", "user_1", "{}", True)}
    assert spark.read.json(f"{tmp_path}/out/quality_records").count() == 2


def test_damaged_and_empty_files(spark, tmp_path):
    times = [dt.datetime(2026, 1, d, 5) for d in (5, 6, 7)] + [dt.datetime(1969, 1, 1)]
    table = spark.createDataFrame([(t, k) for k, t in enumerate(times)], "ts timestamp_ntz, k int").coalesce(1)
    folder = f"{tmp_path}/events"
    table.withColumn("event_date", F.to_date("ts")).write.partitionBy("event_date").parquet(folder)
    table.limit(0).coalesce(1).write.parquet(f"{folder}/event_date=2026-01-09")
    for path in Path(f"{folder}/event_date=2026-01-07").glob("*.parquet"):
        path.write_bytes(b"no table")
        crc = path.with_name(f".{path.name}.crc")
        if crc.exists():
            os.truncate(crc, 0)
    days = {str(r.event_date): tuple(r)[1:] for r in scan_health_by_date(spark, folder, table.schema).collect()}
    assert days == {"2026-01-05": (1, 0, 1, 0), "2026-01-06": (1, 0, 1, 0), "2026-01-07": (1, 1, 0, 0),
                    "1969-01-01": (1, 0, 0, 1), "2026-01-09": (1, 0, 0, 0)}
    assert scan_health(spark, f"{folder}/event_date=2026-01-07", table.schema).first().readable is False
    with pytest.raises(ValueError):
        scan_health_by_date(spark, f"{folder}/event_date=1969-01-01", table.schema)


def test_daily_watch_through_adds_up(spark, data_root):
    folder = f"{data_root}/sf0.01"
    daily = experiments.wtr_by_arm_daily(spark, folder)
    sums = {tuple(r) for r in daily.groupBy("model").agg(*(F.sum(c) for c in ("impressions", "watched", "in_window"))).collect()}
    assert sums == {tuple(r)[:4] for r in experiments.wtr_by_arm(spark, folder).collect()}
    days = daily.groupBy("date").count()
    assert days.where("count <> 3").count() == 0
    assert daily.where("wtr > watch_rate or watch_rate > 100").count() == 0
