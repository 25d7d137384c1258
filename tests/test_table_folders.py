"""Streaming jobs and file lists on tables stored as folders of part files."""

import tempfile

import pytest

from reelcast.plans import stream_events, streams
from reelcast.sources.tables import read_table
from reelcast.streaming import counters


@pytest.fixture(scope="module")
def parted(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("log_lines", "ab_log"):
        read_table(spark, f"{data_root}/sf0.001", name).repartition(4).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_stream_ingest_equals_the_batch_parse(spark, parted):
    expected = stream_events.parse_log_lines(spark, parted).count()
    assert expected > 0
    assert streams.ingest_log_stream(spark, parted).count() == expected


def test_newest_files_are_found_inside_the_folder(spark, parted):
    everything = stream_events.parse_log_lines(spark, parted).count()
    assert stream_events.latest_log_files(spark, parted).count() == everything
    assert 0 < stream_events.latest_log_files(spark, parted, n=1).count() < everything


def test_counters_survive_a_batch_that_was_written_but_not_committed(spark, parted):
    from pathlib import Path

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = sorted(streams.live_arm_counters(spark, parted, out_dir=out).collect())
    expected = counters.finish(counters.arm_counters(read_table(spark, parted, "ab_log")))
    assert [(r.model, r.total, r.successful) for r in first] == sorted(
        (r.model, r.total, r.successful) for r in expected.collect())
    commits = Path(out, "_checkpoint", "commits")
    for commit in commits.iterdir():  # as if the job had stopped before the commit
        commit.unlink()
    assert sorted(streams.live_arm_counters(spark, parted, out_dir=out).collect()) == first
