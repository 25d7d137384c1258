"""File sources and log-record builders on small files written by the test."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelcast.operators import interactions, serving
from reelcast.plans.stream_events import lines
from reelcast.sources import files
from reelcast.sources.tables import SCHEMAS


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_missing_interactions_table_fails(spark, folder):
    with pytest.raises(FileNotFoundError):
        files.read_interactions(spark, f"{folder}/nothing")


def test_scan_bronze_kinds(spark, folder):
    rows = [(1, dt.datetime(2026, 1, 5, 1), "7", "m1", 3, dt.date(2026, 1, 5))]
    spark.createDataFrame(rows, files.BRONZE_SCHEMAS["watch"]).write.partitionBy("event_date") \
        .parquet(f"{folder}/watch_events")
    assert files.scan_bronze(spark, folder, "watch").count() == 1
    empty = files.scan_bronze(spark, folder, "rating")
    assert empty.count() == 0 and "rating" in empty.columns
    with pytest.raises(FileNotFoundError):
        files.scan_bronze(spark, f"{folder}/none", "watch")


def test_json_log_drops_malformed_lines(spark, folder):
    path = os.path.join(folder, "log.jsonl")
    with open(path, "w") as f:
        f.write(json.dumps({"user_id": "1", "model": "A"}) + "\n")
        f.write("{not json\n")
        f.write(json.dumps({"user_id": "2", "model": "B"}) + "\n")
    got = files.read_json_log(spark, path, "user_id string, model string").collect()
    assert sorted(r["user_id"] for r in got) == ["1", "2"]


def test_keyed_json_documents(spark, folder):
    path = os.path.join(folder, "cache.json")
    with open(path, "w") as f:
        json.dump({"m1": {"title": "One"}, "user_5": {"age": 3}, "m2": {"title": "Two"}}, f, indent=2)
    movies = {r["movie_id"]: json.loads(r["doc"]) for r in files.read_keyed_json(spark, path).collect()}
    assert movies == {"m1": {"title": "One"}, "m2": {"title": "Two"}}
    assert files.read_keyed_json(spark, path, keep_users=True).count() == 3


def test_keyed_json_takes_any_key(spark, folder):
    path = os.path.join(folder, "cache.json")
    with open(path, "w") as f:
        json.dump({"ocean's+eleven+2001": {"title": "Ocean's Eleven"}, 'a"]b': {"title": "Odd"}}, f)
    found = {r["movie_id"]: json.loads(r["doc"])["title"] for r in files.read_keyed_json(spark, path).collect()}
    assert found == {"ocean's+eleven+2001": "Ocean's Eleven", 'a"]b': "Odd"}


def test_tolerant_scan_drops_implausible_times(spark, folder):
    rows = [(dt.datetime(1969, 7, 20),), (dt.datetime(2026, 1, 5),), (None,)]
    spark.createDataFrame(rows, "ts timestamp_ntz").write.parquet(f"{folder}/t")
    df, obs = files.scan_tolerant(spark, f"{folder}/t")
    assert df.count() == 1
    assert obs.get["dropped_rows"] == 2 and obs.get["read_rows"] == 3


def test_clean_types(spark):
    rows = [("1", "m1", None, "4.7"), (None, "m2", 3, "2"), ("2", None, 1, "3"), ("3", "m3", 5, "9"), ("4", "m4", 2, None)]
    df = spark.createDataFrame(rows, "user_id string, movie_id string, watch_minutes long, rating string")
    got = {r["user_id"]: (r["watch_minutes"], r["rating"]) for r in interactions.clean_types(df).collect()}
    assert got == {"1": (0, 4), "3": (5, 5), "4": (2, 1)}


def test_experiment_and_impression_records(spark):
    served = spark.createDataFrame(
        [(dt.datetime(2026, 1, 5), "7", "A", 20, [f"m{i}" for i in range(15)], 12.345, None),
         (dt.datetime(2026, 1, 6), "8", "B", 5, [], 3.0, "model error")],
        "ts timestamp_ntz, user_id string, arm string, n int, items array<string>, latency_ms double, error string")
    log = serving.experiment_records(served)
    first = {r["user_id"]: r for r in log.collect()}
    assert first["7"]["n_returned"] == 15 and len(first["7"]["recommendations"]) == 10
    assert first["7"]["response_time_ms"] == pytest.approx(12.35) and first["7"]["success"]
    assert not first["8"]["success"]
    imps = serving.impression_records(log).collect()
    assert len(imps) == 10 and sorted(r["position"] for r in imps) == list(range(1, 11))
    assert len({r["session_id"] for r in imps}) == 1


def test_fingerprint_follows_the_files(spark, folder):
    from reelcast.sources.sinks import derived_table, input_fingerprint
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{folder}/t1")
    first = input_fingerprint(spark, [f"{folder}/t1"])
    assert input_fingerprint(spark, [f"{folder}/t1"]) == first
    spark.createDataFrame([(2,)], "x int").write.mode("append").parquet(f"{folder}/t1")
    assert input_fingerprint(spark, [f"{folder}/t1"]) != first
    built = []

    def build():
        built.append(1)
        return spark.createDataFrame([(7,)], "y int")

    assert derived_table(spark, f"{folder}/d", build).first()["y"] == 7
    assert derived_table(spark, f"{folder}/d", build).first()["y"] == 7
    assert len(built) == 1


def test_per_arm_and_total_single_pass(spark):
    from pyspark.sql import functions as F

    from reelcast.operators.common import per_arm_and_total
    df = spark.createDataFrame([("A", 1), ("A", 2), ("B", 5), (None, 7)], "arm string, v int")
    rows = per_arm_and_total(df, "arm", [F.count(F.lit(1)).alias("n"), F.sum("v").alias("s")], ["A", "B", "C", "all"])
    got = {r["arm"]: (r["n"], r["s"]) for r in rows.collect()}
    assert got == {"A": (2, 3), "B": (1, 5), "C": (None, None), "all": (4, 15)}


def test_log_lines_of_one_file_are_dealt_without_a_sort(spark, folder, capsys):
    """A sort would hold all lines of the file in the memory of one task."""
    rows = [(k, 0, None, f"line {k}") for k in range(500)] + [(7, 0, None, "line 7"), (None, 0, None, None)]
    spark.createDataFrame(rows, SCHEMAS["log_lines"]).coalesce(1).write.parquet(f"{folder}/log_lines.parquet")
    dealt = lines(spark, folder)
    parts = dealt.select(F.spark_partition_id().alias("part"), "msg_offset", "value").collect()
    assert sorted((r.msg_offset or -1, r.value or "") for r in parts) == sorted((r[0] or -1, r[3] or "") for r in rows)
    assert len({r.part for r in parts}) == spark.sparkContext.defaultParallelism
    dealt.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning" in plan and "RoundRobin" not in plan
