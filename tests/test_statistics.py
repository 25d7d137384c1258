"""Test statistics against hand-computed values."""

import math

import pytest
from pyspark.sql import functions as F

from reelcast.functions.distributions import t_quantile, t_two_sided_p_value
from reelcast.operators import drift, experiments


def test_pooled_t_test(spark):
    rows = [("A", 10.0), ("A", 12.0), ("A", 14.0), ("B", 13.0), ("B", 15.0), ("B", 17.0)]
    r = experiments.two_sample_t(spark.createDataFrame(rows, "arm string, x double"), "x").first()
    assert r["t"] == pytest.approx(-1.837117, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.140066, abs=1e-6)
    assert (r["ci_low"] + r["ci_high"]) / 2 == pytest.approx(3.0)
    assert (r["ci_high"] - r["ci_low"]) / 2 == pytest.approx(3.7019, abs=1e-4)


def test_t_needs_two_per_arm(spark):
    rows = [("A", 10.0), ("B", 13.0), ("B", 15.0)]
    r = experiments.two_sample_t(spark.createDataFrame(rows, "arm string, x double"), "x").first()
    assert r["t"] is None and r["p_value"] is None and r["ci_low"] is None


def test_t_distribution_helpers():
    assert t_two_sided_p_value(0.0, 5) == pytest.approx(1.0)
    assert t_quantile(0.975, 4) == pytest.approx(2.776445, abs=1e-5)
    assert t_quantile(0.975, 1e6) == pytest.approx(1.959966, abs=1e-4)


def test_two_proportion_z(spark):
    ctr = spark.createDataFrame([("A", 1000, 100), ("B", 1000, 150)], "arm string, impressions long, clicks long")
    r = experiments.ctr_z_test(ctr).first()
    assert r["z"] == pytest.approx(3.380617, abs=1e-5)
    assert r["p_value"] == pytest.approx(0.000723, abs=1e-6)
    assert (r["ci_low"] + r["ci_high"]) / 2 == pytest.approx(0.05)
    assert (r["ci_high"] - r["ci_low"]) / 2 == pytest.approx(0.028906, abs=1e-6)


def test_z_with_empty_arm(spark):
    ctr = spark.createDataFrame([("A", 1000, 100), ("B", 0, 0)], "arm string, impressions long, clicks long")
    r = experiments.ctr_z_test(ctr).first()
    assert r["p_value"] == 1.0 and r["z"] == 0.0


def _hist(spark, values):
    return drift.histogram(spark.createDataFrame([(float(v),) for v in values], "value double"))


def test_ks_statistic(spark):
    r = drift.ks_from_histograms(_hist(spark, [1, 2, 3, 4]), _hist(spark, [3, 4, 5, 6])).first()
    assert r["statistic"] == pytest.approx(0.5)
    assert r["n_baseline"] == 4 and r["n_recent"] == 4


def test_ks_of_sample_against_itself(spark):
    h = _hist(spark, [1, 1, 2, 5, 5, 5])
    r = drift.ks_from_histograms(h, h).first()
    assert r["statistic"] == 0.0 and r["p_value"] == 1.0 and not r["drift"]


def test_psi_value(spark):
    out = drift.psi_bins(_hist(spark, range(1, 11)), _hist(spark, list(range(1, 10)) + [20]))
    assert out.first()["psi"] == pytest.approx(1.151281, abs=1e-6)
    assert out.count() == 10


def test_psi_constant_baseline_and_self(spark):
    same = drift.psi_bins(_hist(spark, [3, 3, 3]), _hist(spark, [3, 3]))
    assert same.first()["psi"] == pytest.approx(0.0)
    row = same.orderBy("bin").first()
    assert row["lower"] == pytest.approx(2.5)


def test_ndcg_of_served_gains(spark):
    df = spark.createDataFrame([([(1.0, 0.0), (2.0, 0.5), (3.0, 1.0)],)],
                               "g array<struct<position: double, gain: double>>")
    got = df.select(experiments._ndcg(F.col("g")).alias("n")).first()["n"]
    assert got == pytest.approx(0.619906, abs=1e-6)
    assert math.isclose(df.select(experiments._ndcg(F.array_sort("g")).alias("n")).first()["n"], got)
