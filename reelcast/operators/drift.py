"""Data drift: baseline statistics, Kolmogorov-Smirnov tests and PSI.

Samples are reduced to histograms ``(value, count)`` first (map-side partial
aggregation); the tests then run on the histograms. A histogram has one row
per distinct value, which is bounded by the value domain (ratings 1..5,
activity counts), not by the number of rows, so the few ordered windows that
build cumulative distributions run over small inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast.functions.distributions import kolmogorov_p
from reelcast.operators.common import attach_scalars
from reelcast.operators.events import plausible_time

BASELINE_WINDOW = ("2026-01-05", "2026-02-02")
RECENT_WINDOW = ("2026-02-02", "2026-03-02")
PERCENTILES = [0.25, 0.5, 0.75, 0.9]


def in_window(ts: Column, window: tuple[str, str]) -> Column:
    """start <= ts < end for date strings."""
    start, end = window
    return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))


def histogram(values: DataFrame, col: str = "value") -> DataFrame:
    return values.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def summary_stats(values: DataFrame, col: str = "value") -> DataFrame:
    """Mean, sample deviation and exact interpolated percentiles of a sample."""
    x = F.col(col)
    pct = F.percentile(x, PERCENTILES)
    return values.agg(F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), pct.alias("_p")).select(
        "mean", "std", *[F.col("_p")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])])


def rating_baseline(interactions: DataFrame, window=BASELINE_WINDOW) -> DataFrame:
    """Baseline rating statistics; ``window=None`` takes every row."""
    rows = interactions if window is None else interactions.where(in_window(F.col("timestamp"), window))
    hist = rows.groupBy("rating").agg(F.count(F.lit(1)).alias("value_count"))
    stats = summary_stats(rows, "rating")
    shape = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users"),
                     F.count_distinct("movie_id").alias("movies"))
    out = attach_scalars(attach_scalars(hist, stats), shape)
    return out.select(
        F.col("rating").cast("int"), "value_count", "mean", "std", "p25", "p50", "p75", "p90",
        "rows", "users", "movies",
        F.when(F.col("rows") > 0, 1 - F.col("rows") / (F.col("users") * F.col("movies"))).alias("sparsity"))


def rows_per(interactions: DataFrame, key: str) -> DataFrame:
    return interactions.groupBy(key).agg(F.count(F.lit(1)).alias("value"))


def activity_baseline(interactions: DataFrame, window=BASELINE_WINDOW, top_n: int = 10) -> DataFrame:
    rows = interactions.where(in_window(F.col("timestamp"), window))
    per_user = rows_per(rows, "user_id")
    per_movie = rows_per(rows, "movie_id")

    def dist(counts: DataFrame, entity: str) -> DataFrame:
        return counts.agg(
            F.avg("value").alias("mean"), F.percentile("value", 0.5).alias("median"),
            F.stddev_samp("value").alias("std"), F.percentile("value", 0.25).alias("p25"),
            F.percentile("value", 0.75).alias("p75"), F.percentile("value", 0.9).alias("p90"),
        ).select(F.lit(entity).alias("entity"), "*")

    # The top list is a top-n (bounded) over the per-movie counts.
    top = (per_movie.orderBy(F.desc("value"), F.asc("movie_id")).limit(top_n)
           .agg(F.array_sort(F.collect_list(F.struct((-F.col("value")).alias("k"), F.col("movie_id"),
                                                      F.col("value")))).alias("t"))
           .select(F.transform("t", lambda s: F.concat(s["movie_id"], F.lit(":"),
                                                       s["value"].cast("string"))).alias("top_movies")))
    users = dist(per_user, "user").withColumn("top_movies", F.lit(None).cast("array<string>"))
    movies = attach_scalars(dist(per_movie, "movie"), top)
    return users.unionByName(movies).select("entity", "mean", F.col("median").cast("double"), "std",
                                            F.col("p25").cast("double"), F.col("p75").cast("double"),
                                            F.col("p90").cast("double"), "top_movies")


def ks_from_histograms(base_hist: DataFrame, recent_hist: DataFrame, alpha: float = 0.05,
                       group_cols: list[str] | None = None) -> DataFrame:
    """Two-sample KS test from (value, n) histograms; one row per group.

    D = max |F_base(x) - F_recent(x)| over the union of values; the p-value
    is the asymptotic Kolmogorov tail at sqrt(n m / (n + m)) D. Groups
    without baseline or without recent rows produce no row.
    """
    g = group_cols or []
    b = base_hist.select(*g, "value", F.col("n").alias("nb"))
    r = recent_hist.select(*g, "value", F.col("n").alias("nr"))
    j = b.join(r, [*g, "value"], "full_outer").select(
        *g, "value", F.coalesce("nb", F.lit(0)).alias("nb"), F.coalesce("nr", F.lit(0)).alias("nr"))
    w = Window.partitionBy(*g).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wall = Window.partitionBy(*g)
    j = j.select(*g, "value", "nb", "nr",
                 F.sum("nb").over(w).alias("cb"), F.sum("nr").over(w).alias("cr"),
                 F.sum("nb").over(wall).alias("n"), F.sum("nr").over(wall).alias("m"))
    res = j.groupBy(*g).agg(
        F.max(F.abs(F.try_divide("cb", "n") - F.try_divide("cr", "m"))).alias("statistic"),
        F.first("n").alias("n_baseline"), F.first("m").alias("n_recent"),
        F.try_divide(F.sum(F.col("value") * F.col("nb")), F.first("n")).alias("mean_baseline"),
        F.try_divide(F.sum(F.col("value") * F.col("nr")), F.first("m")).alias("mean_recent"))
    res = res.where((F.col("n_baseline") > 0) & (F.col("n_recent") > 0))
    n, m = F.col("n_baseline"), F.col("n_recent")
    arg = F.sqrt(n * m / (n + m)) * F.col("statistic")
    p = kolmogorov_p(arg)
    return res.select(*g, F.col("n_baseline").cast("long"), F.col("n_recent").cast("long"),
                      F.col("statistic").cast("double"), p.alias("p_value"), (p < alpha).alias("drift"),
                      F.col("mean_baseline").cast("double"), F.col("mean_recent").cast("double"),
                      (F.col("mean_recent") - F.col("mean_baseline")).cast("double").alias("mean_shift"))


def rating_drift_ks(interactions: DataFrame, base=BASELINE_WINDOW, recent=RECENT_WINDOW) -> DataFrame:
    b = interactions.where(in_window(F.col("timestamp"), base))
    r = interactions.where(in_window(F.col("timestamp"), recent))
    return ks_from_histograms(histogram(b, "rating"), histogram(r, "rating"))


def activity_drift_ks(interactions: DataFrame, base=BASELINE_WINDOW, recent=RECENT_WINDOW) -> DataFrame:
    b = rows_per(interactions.where(in_window(F.col("timestamp"), base)), "user_id")
    r = rows_per(interactions.where(in_window(F.col("timestamp"), recent)), "user_id")
    return ks_from_histograms(histogram(b), histogram(r))


def psi_bins(base_hist: DataFrame, recent_hist: DataFrame, bins: int = 10,
             floor: float = 1e-6) -> DataFrame:
    """PSI over ``bins`` equal-width bins of the baseline range, one row per bin.

    Bins are half-open except the last, which is closed; a constant baseline
    uses [v - 0.5, v + 0.5]. Recent values outside the range fall in no bin
    but count in the recent total. Shares are floored at ``floor``.
    """
    rng = base_hist.agg(F.min("value").alias("lo0"), F.max("value").alias("hi0"),
                        F.sum("n").alias("nb_total"))
    rng = rng.select("nb_total",
                     F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                     F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    rng = attach_scalars(rng, recent_hist.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("nr_total")))
    width = (F.col("hi") - F.col("lo")) / bins

    def binned(hist: DataFrame, count_name: str) -> DataFrame:
        h = attach_scalars(hist, rng.select("lo", "hi"))
        idx = F.when(F.col("value") == F.col("hi"), F.lit(bins)).otherwise(
            F.floor((F.col("value") - F.col("lo")) / ((F.col("hi") - F.col("lo")) / bins)) + 1)
        inside = (F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi"))
        return (h.where(inside).groupBy(F.least(idx, F.lit(bins)).cast("int").alias("bin"))
                .agg(F.sum("n").alias(count_name)))

    spine = rng.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi",
                       "nb_total", "nr_total")
    spine = spine.select("bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                         (F.col("lo") + F.col("bin") * width).alias("upper"), "nb_total", "nr_total")
    out = (spine.join(binned(base_hist, "cb"), "bin", "left").join(binned(recent_hist, "cr"), "bin", "left"))
    b_share = F.greatest(F.coalesce(F.col("cb"), F.lit(0)) / F.col("nb_total"), F.lit(floor))
    r_share = F.greatest(F.when(F.col("nr_total") > 0, F.coalesce(F.col("cr"), F.lit(0)) / F.col("nr_total"))
                         .otherwise(F.lit(0.0)), F.lit(floor))
    out = out.select("bin", F.col("lower").cast("double"), F.col("upper").cast("double"),
                     b_share.alias("baseline_share"), r_share.alias("recent_share"))
    term = (F.col("recent_share") - F.col("baseline_share")) * F.log(F.col("recent_share") / F.col("baseline_share"))
    return out.withColumn("psi", F.sum(term).over(Window.partitionBy()))


def rating_psi(interactions: DataFrame, base=BASELINE_WINDOW, recent=RECENT_WINDOW, bins: int = 10) -> DataFrame:
    b = interactions.where(in_window(F.col("timestamp"), base))
    r = interactions.where(in_window(F.col("timestamp"), recent))
    return psi_bins(histogram(b, "rating"), histogram(r, "rating"), bins)


def psi_level(psi: Column) -> Column:
    return F.when(psi < 0.1, "no_drift").when(psi < 0.2, "moderate_drift").otherwise("significant_drift")


def popularity_drift(interactions: DataFrame, base=BASELINE_WINDOW, recent=RECENT_WINDOW,
                     bins: int = 10) -> DataFrame:
    b = rows_per(interactions.where(in_window(F.col("timestamp"), base)), "movie_id")
    r = rows_per(interactions.where(in_window(F.col("timestamp"), recent)), "movie_id")
    table = psi_bins(histogram(b), histogram(r), bins)
    return table.agg(F.first("psi").alias("psi")).select(
        "psi", psi_level(F.col("psi")).alias("level"), (F.col("psi") >= 0.1).alias("drift"))


def drift_report(interactions: DataFrame, base=BASELINE_WINDOW, recent=RECENT_WINDOW) -> DataFrame:
    """One row per test with level codes, overall verdict and sample ratio."""
    def ks_cols(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("test"), "statistic", "drift",
            F.when(F.col("drift"), F.lit(2)).otherwise(F.lit(0)).alias("level_code"),
            F.when(F.col("mean_baseline") != 0, 100.0 * F.col("mean_shift") / F.col("mean_baseline"))
             .alias("mean_shift_pct"))

    rating = ks_cols(rating_drift_ks(interactions, base, recent), "rating")
    activity = ks_cols(activity_drift_ks(interactions, base, recent), "user_activity")
    pop = popularity_drift(interactions, base, recent).select(
        F.lit("popularity").alias("test"), F.col("psi").alias("statistic"), "drift",
        F.when(F.col("level") == "no_drift", 0).when(F.col("level") == "moderate_drift", 1)
         .otherwise(2).alias("level_code"),
        F.lit(None).cast("double").alias("mean_shift_pct"))
    tests = rating.unionByName(activity).unionByName(pop)
    sizes = interactions.agg(
        F.count_if(in_window(F.col("timestamp"), base)).alias("nb"),
        F.count_if(in_window(F.col("timestamp"), recent)).alias("nr"))
    overall = tests.agg(F.bool_or("drift").alias("any_drift"))
    out = attach_scalars(attach_scalars(tests, overall), sizes)
    return out.select("test", F.col("statistic").cast("double"), "drift", F.col("level_code").cast("int"),
                      "mean_shift_pct", "any_drift",
                      F.when(F.col("nb") > 0, F.col("nr") / F.col("nb")).alias("sample_ratio"))


def drift_metrics_daily(interactions: DataFrame, base=BASELINE_WINDOW, recent=RECENT_WINDOW) -> DataFrame:
    """Each recent day's ratings tested against the baseline, as metric rows."""
    b = histogram(interactions.where(in_window(F.col("timestamp"), base)), "rating")
    r_rows = interactions.where(in_window(F.col("timestamp"), recent)).select(
        F.to_date("timestamp").alias("date"), F.col("rating").alias("value"))
    r = r_rows.groupBy("date", "value").agg(F.count(F.lit(1)).alias("n"))
    days = r.select("date").distinct()
    # the baseline histogram, repeated for each recent day (days x distinct values)
    b_days = days.withColumn("_k", F.lit(1)).join(F.broadcast(b.withColumn("_k", F.lit(1))), "_k").drop("_k")
    ks = ks_from_histograms(b_days, r, group_cols=["date"])
    metrics = ks.select(
        "date",
        F.explode(F.array(
            F.struct(F.lit("ks_statistic").alias("metric"), F.col("statistic").alias("value")),
            F.struct(F.lit("ks_p_value").alias("metric"), F.col("p_value").alias("value")),
            F.struct(F.lit("mean_shift_pct").alias("metric"),
                     F.when(F.col("mean_baseline") != 0,
                            100.0 * F.col("mean_shift") / F.col("mean_baseline")).alias("value")),
            F.struct(F.lit("n_recent").alias("metric"), F.col("n_recent").cast("double").alias("value")),
        )).alias("m"))
    return metrics.select("date", F.col("m.metric").alias("metric"), F.col("m.value").alias("value"))


def week_of(ts: Column) -> Column:
    """The Monday that ends the week (Monday 00:00 to the next) of a time."""
    return F.date_add(F.trunc(ts.cast("date"), "week"), 7)


def weekly_samples(interactions: DataFrame) -> DataFrame:
    """Per week, the distributions that drift tests compare: ``(run_date, sample, value, n)``.

    Samples are 'rating' (ratings), 'activity' (rows per user) and 'popularity'
    (rows per movie). Rows with implausible times are ignored.
    """
    rows = interactions.where(plausible_time(F.col("timestamp"))).withColumn("run_date", week_of(F.col("timestamp")))

    def counted(values: DataFrame, sample: str) -> DataFrame:
        return values.groupBy("run_date", F.col("value").cast("long").alias("value")).agg(
            F.count(F.lit(1)).alias("n")).select("run_date", F.lit(sample).alias("sample"), "value", "n")

    per = {key: rows.groupBy("run_date", key).agg(F.count(F.lit(1)).alias("value")) for key in ("user_id", "movie_id")}
    return (counted(rows.withColumn("value", F.col("rating")), "rating")
            .unionByName(counted(per["user_id"], "activity")).unionByName(counted(per["movie_id"], "popularity")))


def psi_by_group(base: DataFrame, recent: DataFrame, keys: list[str], bins: int = 10, floor: float = 1e-6) -> DataFrame:
    """``(*keys, psi)`` of histograms ``(*keys, value, n)``, with the bins and floors of ``psi_bins``.

    Bins that are empty on both sides add nothing, so only filled ones are formed.
    """
    edges = base.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.sum("n").alias("nb"))
    half = F.when(F.col("lo") == F.col("hi"), 0.5).otherwise(0.0)
    edges = edges.select(*keys, "nb", (F.col("lo") - half).alias("lo"), (F.col("hi") + half).alias("hi")).join(
        recent.groupBy(*keys).agg(F.sum("n").alias("nr")), keys)
    both = base.select(*keys, "value", F.col("n").alias("b"), F.lit(0).alias("r")).unionByName(
        recent.select(*keys, "value", F.lit(0).alias("b"), F.col("n").alias("r"))).join(edges, keys)
    spot = F.least(F.floor((F.col("value") - F.col("lo")) / ((F.col("hi") - F.col("lo")) / bins)) + 1, F.lit(bins))
    shares = both.where(F.col("value").between(F.col("lo"), F.col("hi"))).groupBy(*keys, spot.alias("bin")).agg(
        F.greatest(F.sum("b") / F.first("nb"), F.lit(floor)).alias("b"), F.greatest(F.sum("r") / F.first("nr"), F.lit(floor)).alias("r"))
    return shares.groupBy(*keys).agg(F.sum((F.col("r") - F.col("b")) * F.log(F.col("r") / F.col("b"))).alias("psi"))


def weekly_tests(samples: DataFrame) -> DataFrame:
    """Each week of ``weekly_samples`` tested against every earlier one.

    Returns ``(baseline_date, run_date, rating_p, activity_p, popularity_psi)``.
    Histograms are small whatever the number of interactions.
    """
    keys = ["baseline_date", "run_date"]
    weeks = samples.select("run_date").distinct()
    pairs = weeks.select(F.col("run_date").alias("baseline_date")).join(weeks, F.col("baseline_date") < F.col("run_date"))
    base = pairs.join(samples.withColumnRenamed("run_date", "baseline_date"), "baseline_date")
    recent = pairs.join(samples, "run_date")

    def of(sample: str) -> list[DataFrame]:
        return [side.where(F.col("sample") == sample).select(*keys, "value", "n") for side in (base, recent)]

    p = {sample: ks_from_histograms(*of(sample), group_cols=keys).select(*keys, F.col("p_value").alias(f"{sample}_p"))
         for sample in ("rating", "activity")}
    return p["rating"].join(p["activity"], keys).join(
        psi_by_group(*of("popularity"), keys).withColumnRenamed("psi", "popularity_psi"), keys)
