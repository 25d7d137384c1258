"""Jobs that fit the hybrid recommender several times: tuning and backtesting."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.operators import models as mo
from reelcast.plans.layers import gold, movies
from reelcast.plans.modeling import rmse_of, split_rows
from reelcast.session import cut_lineage, run_id, work_path


def tune_hybrid(spark: SparkSession, data_dir: str, settings: tuple[tuple[int, float], ...] = mo.TUNED_SETTINGS,
                out_dir: str | None = None) -> DataFrame:
    """Validation error of each model size and factor penalty; the best one is refitted, tested and saved."""
    rows = split_rows(spark, data_dir)
    train, test = (rows.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    tried, model = mo.tune_hybrid(train, movies(spark, data_dir), settings)
    model.save(out_dir or work_path(spark, "models", f"tuned-{run_id()}"))
    error = rmse_of(mo.predict_ratings(model, test.select("user_id", "movie_id", "rating"), with_content=True)).first().rmse
    return spark.createDataFrame(
        [(*setting, None if k else error, k == 0) for k, setting in enumerate(tried)],
        "n_factors int, regularization double, val_rmse double, test_rmse double, chosen boolean")


def rolling_backtest(spark: SparkSession, data_dir: str, first_cutoff: str = "2026-02-02",
                     config: mo.HybridConfig | None = None) -> DataFrame:
    """Retrain at every Monday from ``first_cutoff`` on and predict the week after it.

    The model is compared with the global mean and biases alone.
    """
    rows = gold(spark, data_dir).select("user_id", "movie_id", "rating", "timestamp")
    return backtest(rows, movies(spark, data_dir), datetime.fromisoformat(first_cutoff), config)


def backtest(interactions: DataFrame, movie_table: DataFrame, first_cutoff: datetime,
             config: mo.HybridConfig | None = None) -> DataFrame:
    """``(cutoff, n_train, n_test, n_known, rmse, baseline_rmse)`` for each week with rows before and after its start.

    Each model sees only rows before its cutoff. The factor penalty is chosen on
    validation rows at the first cutoff and kept, unless ``config`` names one.
    """
    spark, cfg, out = interactions.sparkSession, config or mo.HybridConfig(), []
    rows = cut_lineage(interactions)
    ts = F.col("timestamp")
    weeks = {r.week for r in rows.where(ts >= F.lit(first_cutoff)).select(
        F.floor(F.datediff(ts, F.lit(first_cutoff)) / 7).alias("week")).distinct().collect()}  # one number per week
    for cutoff in (first_cutoff + timedelta(weeks=k) for k in sorted(weeks)):
        train = rows.where(ts < F.lit(cutoff))
        test = cut_lineage(rows.where((ts >= F.lit(cutoff)) & (ts < F.lit(cutoff + timedelta(days=7)))).select("user_id", "movie_id", "rating"))
        n_train = train.count()
        if not n_train:
            continue
        if cfg.als_reg is None:
            model, _ = mo.train_hybrid(spark, train, movie_table, cfg)
            cfg = mo.HybridConfig.from_json(model.param("config"))
        else:
            content = mo.content_inputs(train, movie_table)
            model = mo.fit_model(train, mo.validation_rows(train, content, cfg), content, cfg)
        known = test.join(model.users.select("user_id"), "user_id", "left_semi").join(model.items.select("movie_id"), "movie_id", "left_semi")
        fitted, plain = (rmse_of(mo.predict_ratings(m, test, with_content)).first()
                         for m, with_content in ((model, True), (mo.bias_model(train), False)))
        out.append((cutoff.date(), n_train, fitted.n, known.count(), fitted.rmse, plain.rmse))
    return spark.createDataFrame(out, "cutoff date, n_train long, n_test long, n_known long, rmse double, baseline_rmse double")
