"""A/B experiment analysis over the experiment log and user responses.

Served lists are exploded to one row per shown item and left-joined to the
*distinct* response pairs, so a list never meets more than one response row
per item. Per-list metrics aggregate by a list id assigned before the
explode; statistics per arm then reduce to counts, sums and sums of squares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.functions.distributions import normal_two_sided_p, t_p_value_udf, t_quantile_udf
from reelcast.operators.common import attach_scalars, per_arm_and_total

ARMS = ("A", "B")


def served(ab_log: DataFrame) -> DataFrame:
    """Served-list records (feedback rows carry an event type)."""
    return ab_log.where(F.col("event_type").isNull())


def arm_request_stats(ab_log: DataFrame) -> DataFrame:
    ok = F.coalesce(F.col("success"), F.lit(False))
    return (served(ab_log).where(F.col("model").isNotNull())
            .groupBy("model")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(ok).alias("successful"),
                 F.avg(F.when(ok, F.col("response_time_ms"))).alias("mean_latency_ms"),
                 F.avg(F.when(ok, F.col("n_returned"))).alias("mean_returned"))
            .select("model", "total", "successful",
                    (F.col("total") - F.col("successful")).alias("failed"),
                    (F.col("successful") / F.col("total")).alias("success_rate"),
                    "mean_latency_ms", "mean_returned"))


def successful(ab_log: DataFrame) -> DataFrame:
    return served(ab_log).where(F.coalesce(F.col("success"), F.lit(False)) & F.col("model").isNotNull())


def assignment_audit(ab_log: DataFrame) -> DataFrame:
    """Users and requests per arm; users seen in more than one arm."""
    ok = successful(ab_log)
    per_arm = ok.groupBy("model").agg(F.count_distinct("user_id").alias("users"),
                                      F.count(F.lit(1)).alias("requests"))
    per_user = ok.groupBy("user_id").agg(F.count_distinct("model").alias("_arms"))
    overall = per_user.agg(F.count(F.lit(1)).alias("total_users"),
                           F.count_if(F.col("_arms") > 1).alias("users_in_both"))
    return attach_scalars(per_arm, overall).select(
        "model", "users", "requests", "total_users", "users_in_both",
        (F.col("users_in_both") == 0).alias("pass"))


TELEMETRY_FIELDS = ["user_id", "model", "recommendations", "timestamp"]


def telemetry_audit(ab_log: DataFrame) -> DataFrame:
    """For each expected field: records, records missing it, and whether none is."""
    counts = served(ab_log).agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col(f).isNull()).alias(f"m_{f}") for f in TELEMETRY_FIELDS])
    stacked = counts.select(
        "records",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"m_{f}").alias("missing"))
                            for f in TELEMETRY_FIELDS])).alias("s"))
    return stacked.select(F.col("s.field").alias("field"), "records", F.col("s.missing").alias("missing"),
                          (F.col("s.missing") == 0).alias("present"))


def two_sample_t(samples: DataFrame, value_col: str, arm_col: str = "arm") -> DataFrame:
    """Pooled two-sample t-test of A against B, interval for B - A.

    t = (mean_a - mean_b) / sqrt(s2 (1/n_a + 1/n_b)) with the pooled sample
    variance s2 and n_a + n_b - 2 degrees of freedom; the 95% interval is
    (mean_b - mean_a) +- t_0.975(df) sqrt(var_pop_a/n_a + var_pop_b/n_b).
    Null statistics when an arm has fewer than two samples.
    """
    x = F.col(value_col)
    agg = samples.agg(*[
        e for arm in ARMS for e in (
            F.count_if((F.col(arm_col) == arm) & x.isNotNull()).alias(f"n_{arm.lower()}"),
            F.avg(F.when(F.col(arm_col) == arm, x)).alias(f"mean_{arm.lower()}"),
            F.var_samp(F.when(F.col(arm_col) == arm, x)).alias(f"vs_{arm.lower()}"),
            F.var_pop(F.when(F.col(arm_col) == arm, x)).alias(f"vp_{arm.lower()}"),
        )])
    n_a, n_b = F.col("n_a"), F.col("n_b")
    enough = (n_a >= 2) & (n_b >= 2)
    dof = (n_a + n_b - 2).cast("double")
    s2 = ((n_a - 1) * F.col("vs_a") + (n_b - 1) * F.col("vs_b")) / dof
    se = F.sqrt(s2 * (1.0 / n_a + 1.0 / n_b))
    t = F.when(enough & (se > 0), (F.col("mean_a") - F.col("mean_b")) / se)
    half = t_quantile_udf(F.lit(0.975), dof) * F.sqrt(F.col("vp_a") / n_a + F.col("vp_b") / n_b)
    diff = F.col("mean_b") - F.col("mean_a")
    return agg.select(
        "n_a", "n_b", "mean_a", "mean_b", t.alias("t"),
        F.when(t.isNotNull(), t_p_value_udf(t, dof)).alias("p_value"),
        F.when(enough, diff - half).alias("ci_low"),
        F.when(enough, diff + half).alias("ci_high"),
    )


def latency_t_test(ab_log: DataFrame) -> DataFrame:
    samples = successful(ab_log).where(F.col("model").isin(*ARMS)).select(
        F.col("model").alias("arm"), "response_time_ms")
    return two_sample_t(samples, "response_time_ms")


# ---------------------------------------------------------------- online accuracy

def list_items(ab_log: DataFrame, k: int | None = None) -> DataFrame:
    """One row per item of each logged successful non-empty list.

    list_id is assigned per record before exploding, so identical repeated
    records stay separate lists.
    """
    lists = (served(ab_log)
             .where(F.coalesce(F.col("success"), F.lit(False))
                    & (F.coalesce(F.size("recommendations"), F.lit(0)) > 0))
             .select(F.monotonically_increasing_id().alias("list_id"), "user_id", "model",
                     "recommendations"))
    items = lists.select("list_id", "user_id", "model",
                         F.posexplode("recommendations").alias("pos0", "movie_id"))
    items = items.select("list_id", "user_id", "model", (F.col("pos0") + 1).alias("position"), "movie_id")
    if k is not None:
        items = items.where(F.col("position") <= k)
    return items


def _gain(interaction: Column) -> Column:
    return F.when(interaction == "watch", 1.0).when(interaction == "click", 0.5).otherwise(0.3)


def mark_items(items: DataFrame, responses: DataFrame, clicks_only: bool) -> DataFrame:
    """Add match flags/gains of each item: any-arm (``*_all``) and same-arm (``*_arm``)."""
    resp = responses
    if clicks_only:
        resp = resp.where(F.col("interaction_type") == "click")
    any_pairs = resp.groupBy("user_id", "movie_id").agg(F.max(_gain(F.col("interaction_type"))).alias("g_all"))
    arm_pairs = (resp.where(F.col("model").isNotNull())
                 .groupBy("user_id", "movie_id", "model")
                 .agg(F.max(_gain(F.col("interaction_type"))).alias("g_arm")))
    out = (items.join(any_pairs, ["user_id", "movie_id"], "left")
           .join(arm_pairs, ["user_id", "movie_id", "model"], "left"))
    return out.select("list_id", "user_id", "model", "position", "movie_id",
                      F.coalesce(F.col("g_all"), F.lit(0.0)).alias("g_all"),
                      F.coalesce(F.col("g_arm"), F.lit(0.0)).alias("g_arm"))


def _pick(arm_col: str, total_col: str) -> Column:
    """The per-arm value on arm rows, the overall value on the total row."""
    return F.when(F.col("_total"), F.col(total_col)).otherwise(F.col(arm_col))


def ctr_by_arm(spark: SparkSession, ab_log: DataFrame, responses: DataFrame) -> DataFrame:
    marked = mark_items(list_items(ab_log), responses, clicks_only=True)
    rows = per_arm_and_total(marked, "model", [
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.col("g_arm") > 0).alias("c_arm"),
        F.count_if(F.col("g_all") > 0).alias("c_all")], [*ARMS, "all"])
    rows = rows.select("arm", F.coalesce("impressions", F.lit(0)).cast("long").alias("impressions"),
                       F.coalesce(F.when(F.col("_total"), F.col("c_all")).otherwise(F.col("c_arm")),
                                  F.lit(0)).cast("long").alias("clicks"))
    return rows.select("arm", "impressions", "clicks",
                       F.when(F.col("impressions") > 0,
                              F.round(100.0 * F.col("clicks") / F.col("impressions"), 2))
                        .otherwise(F.lit(0.0)).alias("ctr"))


def ctr_z_test(ctr: DataFrame) -> DataFrame:
    """Pooled two-proportion z-test of B against A from ctr_by_arm counts."""
    row = ctr.agg(*[e for arm in ARMS for e in (
        F.sum(F.when(F.col("arm") == arm, F.col("impressions"))).alias(f"n_{arm.lower()}"),
        F.sum(F.when(F.col("arm") == arm, F.col("clicks"))).alias(f"c_{arm.lower()}"))])
    n_a, n_b, c_a, c_b = (F.coalesce(F.col(c), F.lit(0)).cast("double") for c in ("n_a", "n_b", "c_a", "c_b"))
    p_a = F.when(n_a > 0, c_a / n_a).otherwise(0.0)
    p_b = F.when(n_b > 0, c_b / n_b).otherwise(0.0)
    both = (n_a > 0) & (n_b > 0)
    pool = (c_a + c_b) / (n_a + n_b)
    se = F.sqrt(pool * (1 - pool) * (1.0 / n_a + 1.0 / n_b))
    z = F.when(both & (se > 0), (p_b - p_a) / se).otherwise(F.lit(0.0))
    p = F.when(both, normal_two_sided_p(z)).otherwise(F.lit(1.0))
    half = 1.96 * F.sqrt(F.when(n_a > 0, p_a * (1 - p_a) / n_a).otherwise(0.0)
                         + F.when(n_b > 0, p_b * (1 - p_b) / n_b).otherwise(0.0))
    return row.select(p_a.alias("ctr_a"), p_b.alias("ctr_b"), z.alias("z"), p.alias("p_value"),
                      ((p_b - p_a) - half).alias("ci_low"), ((p_b - p_a) + half).alias("ci_high"),
                      (p < 0.05).alias("significant"))


def per_list_precision(ab_log: DataFrame, responses: DataFrame, k: int = 10) -> DataFrame:
    marked = mark_items(list_items(ab_log, k), responses, clicks_only=False)
    return marked.groupBy("list_id", "model").agg(
        (F.count_if(F.col("g_arm") > 0) / F.lit(float(k))).alias("p_arm"),
        (F.count_if(F.col("g_all") > 0) / F.lit(float(k))).alias("p_all"))


def online_precision_at_k(spark: SparkSession, ab_log: DataFrame, responses: DataFrame,
                          k: int = 10) -> DataFrame:
    per_list = per_list_precision(ab_log, responses, k)
    rows = per_arm_and_total(per_list, "model", [
        F.count(F.lit(1)).alias("lists"),
        F.avg("p_arm").alias("m_arm"), F.stddev_pop("p_arm").alias("s_arm"),
        F.avg("p_all").alias("m_all"), F.stddev_pop("p_all").alias("s_all")], [*ARMS, "all"])
    return rows.select("arm", F.coalesce("lists", F.lit(0)).cast("long").alias("lists"),
                       F.round(F.coalesce(_pick("m_arm", "m_all"), F.lit(0.0)), 4).alias("mean_precision"),
                       F.round(F.coalesce(_pick("s_arm", "s_all"), F.lit(0.0)), 4).alias("std_precision"))


def _ndcg(gains: Column) -> Column:
    """NDCG of a list of (position, gain) structs: DCG over the ideal re-sort."""
    ordered = F.array_sort(gains)  # by position
    dcg = F.aggregate(ordered, F.lit(0.0),
                      lambda acc, x: acc + x["gain"] / F.log2(x["position"] + 1.0))
    ideal_gains = F.reverse(F.array_sort(F.transform(gains, lambda x: x["gain"])))
    idcg = F.aggregate(F.transform(ideal_gains, lambda g, i: g / F.log2(i + 2.0)),
                       F.lit(0.0), lambda acc, v: acc + v)
    return F.when(idcg > 0, dcg / idcg).otherwise(F.lit(0.0))


def online_ndcg_at_k(spark: SparkSession, ab_log: DataFrame, responses: DataFrame,
                     k: int = 10) -> DataFrame:
    """Per-list NDCG at k with graded gains (watch 1, click 0.5, other 0.3).

    Each list holds at most k items after the cut, so gathering one list's
    gains into an array is bounded by k.
    """
    marked = mark_items(list_items(ab_log, k), responses, clicks_only=False)
    per_list = marked.groupBy("list_id", "model").agg(
        F.collect_list(F.struct(F.col("position").cast("double").alias("position"),
                                F.col("g_arm").alias("gain"))).alias("ga"),
        F.collect_list(F.struct(F.col("position").cast("double").alias("position"),
                                F.col("g_all").alias("gain"))).alias("gl"))
    per_list = per_list.select("model", _ndcg(F.col("ga")).alias("n_arm"), _ndcg(F.col("gl")).alias("n_all"))
    rows = per_arm_and_total(per_list, "model", [
        F.count(F.lit(1)).alias("lists"),
        F.avg("n_arm").alias("m_arm"), F.stddev_pop("n_arm").alias("s_arm"),
        F.avg("n_all").alias("m_all"), F.stddev_pop("n_all").alias("s_all")], [*ARMS, "all"])
    return rows.select("arm", F.coalesce("lists", F.lit(0)).cast("long").alias("lists"),
                       F.coalesce(_pick("m_arm", "m_all"), F.lit(0.0)).alias("mean_ndcg"),
                       F.coalesce(_pick("s_arm", "s_all"), F.lit(0.0)).alias("std_ndcg"))


def precision_t_test(ab_log: DataFrame, responses: DataFrame, k: int = 10) -> DataFrame:
    per_list = per_list_precision(ab_log, responses, k).where(F.col("model").isin(*ARMS))
    res = two_sample_t(per_list.select(F.col("model").alias("arm"), "p_arm"), "p_arm")
    return res.select("n_a", "n_b", "mean_a", "mean_b", "t", "p_value",
                      F.coalesce(F.col("p_value") < 0.05, F.lit(False)).alias("significant"))


def ab_verdict(ctr: DataFrame, z: DataFrame, precision: DataFrame, audit: DataFrame,
               telemetry: DataFrame, latency: DataFrame) -> DataFrame:
    """One-row decision: the higher-CTR arm when its test is significant, else continue."""
    prec = precision.agg(F.max(F.when(F.col("arm") == "A", F.col("mean_precision"))).alias("precision_a"),
                         F.max(F.when(F.col("arm") == "B", F.col("mean_precision"))).alias("precision_b"))
    aud = audit.agg(F.coalesce(F.bool_and("pass"), F.lit(True)).alias("assignment_pass"))
    tel = telemetry.agg(F.bool_and("present").alias("telemetry_pass"))
    lat = latency.select(F.col("p_value").alias("latency_p"))
    rates = ctr.agg(F.max(F.when(F.col("arm") == "A", F.col("ctr"))).alias("ctr_a"),
                    F.max(F.when(F.col("arm") == "B", F.col("ctr"))).alias("ctr_b"))
    zz = attach_scalars(rates, z.select(F.col("p_value").alias("ctr_p"), F.col("z").alias("ctr_z")))
    row = attach_scalars(attach_scalars(attach_scalars(attach_scalars(zz, prec), aud), tel), lat)
    # the sign of z, as the reported rates are rounded
    decision = (F.when((F.col("ctr_p") < 0.05) & (F.col("ctr_z") > 0), F.lit("B"))
                .when((F.col("ctr_p") < 0.05) & (F.col("ctr_z") < 0), F.lit("A"))
                .otherwise(F.lit("continue")))
    return row.select("ctr_a", "ctr_b", "ctr_p", "precision_a", "precision_b", "latency_p",
                      "assignment_pass", "telemetry_pass", decision.alias("decision"))


# ---------------------------------------------------------------- tracker watch-through

def credited_impressions(impressions: DataFrame, viewings: DataFrame, min_minutes: float, window_days: int) -> DataFrame:
    """Impressions with the length of their pair's longest viewing: ``w`` if it reached
    ``min_minutes``, ``iw`` if it also came at most ``window_days`` after (no lower bound)."""
    longest = (viewings.groupBy("user_id", "movie_id")
               .agg(F.min(F.struct((-F.col("watch_duration_minutes")).alias("neg"),
                                   F.col("timestamp").alias("vts"))).alias("best"))
               .select("user_id", "movie_id", (-F.col("best.neg")).alias("duration"),
                       F.col("best.vts").alias("view_ts")))
    joined = impressions.join(longest, ["user_id", "movie_id"], "left")
    watched = F.coalesce(F.col("duration") >= min_minutes, F.lit(False))
    delay = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("view_ts"))
    in_window = watched & F.coalesce(delay <= F.lit(window_days * 86_400_000_000), F.lit(False))
    return joined.select("timestamp", "model", watched.alias("w"), in_window.alias("iw"), "duration")


def wtr_by_arm_daily(impressions: DataFrame, viewings: DataFrame, min_minutes: float = 20, window_days: int = 7) -> DataFrame:
    """Watch-through per day of recommendation for both arms and over all, as a series for monitoring.

    Every day with an impression has all three rows.
    """
    flagged = credited_impressions(impressions, viewings, min_minutes, window_days).withColumn("date", F.to_date("timestamp"))
    of = {**{arm: F.coalesce(F.col("model") == arm, F.lit(False)) for arm in ARMS}, "all": F.lit(True)}
    counts = [F.struct(F.lit(arm).alias("model"), F.count_if(mine).alias("impressions"), F.count_if(mine & F.col("w")).alias("watched"),
                       F.count_if(mine & F.col("iw")).alias("in_window")) for arm, mine in of.items()]
    rows = flagged.where(F.col("date").isNotNull()).groupBy("date").agg(F.array(*counts).alias("arms")).select("date", F.inline("arms"))
    return rows.select("*", *(F.coalesce(F.try_divide(100.0 * F.col(c), F.col("impressions")), F.lit(0.0)).alias(name)
                              for c, name in (("watched", "watch_rate"), ("in_window", "wtr"))))


def wtr_by_arm(spark: SparkSession, impressions: DataFrame, viewings: DataFrame,
               min_minutes: float = 20, window_days: int = 7) -> DataFrame:
    """Per arm and overall, watched impressions, those watched in time and both rates."""
    flagged = credited_impressions(impressions, viewings, min_minutes, window_days)
    aggs = [F.count(F.lit(1)).alias("impressions"), F.count_if("w").alias("watched"),
            F.count_if("iw").alias("in_window"), F.avg(F.when(F.col("iw"), F.col("duration"))).alias("mean_minutes")]
    rows = per_arm_and_total(flagged, "model", aggs, [*ARMS, "all"])
    rows = rows.select("arm", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("impressions", "watched", "in_window")],
                       "mean_minutes")

    def pct(c: str) -> Column:
        return F.when(F.col("impressions") > 0, 100.0 * F.col(c) / F.col("impressions")).otherwise(0.0)

    return rows.select(F.col("arm").alias("model"), F.col("impressions").cast("long"),
                       F.col("watched").cast("long"), F.col("in_window").cast("long"),
                       pct("watched").alias("watch_rate"), pct("in_window").alias("wtr"),
                       F.col("mean_minutes").cast("double"))


def wtr_comparison(wtr: DataFrame, meaningful_points: float = 2.0) -> DataFrame:
    row = wtr.agg(F.max(F.when(F.col("model") == "A", F.round("wtr", 2))).alias("wtr_a"),
                  F.max(F.when(F.col("model") == "B", F.round("wtr", 2))).alias("wtr_b"))
    diff = F.col("wtr_b") - F.col("wtr_a")
    return row.select(
        "wtr_a", "wtr_b", diff.alias("diff"),
        F.when(F.col("wtr_a") == 0, F.lit(0.0)).otherwise(100.0 * diff / F.col("wtr_a")).alias("lift_pct"),
        F.when(diff > 0, "B").when(diff < 0, "A").otherwise("tie").alias("winner"),
        (F.abs(diff) > meaningful_points).alias("meaningful"))


def experiment_events(impressions: DataFrame, responses: DataFrame, viewings: DataFrame) -> DataFrame:
    """One event table from the tracker logs, aligned by column name."""
    return (impressions.unionByName(responses, allowMissingColumns=True)
            .unionByName(viewings, allowMissingColumns=True))


def feedback_by_arm(spark: SparkSession, ab_log: DataFrame) -> DataFrame:
    """Explicit feedback of the experiment log per arm: ratings given to
    recommended movies, their mean and the share of high (>= 4) ratings."""
    fb = ab_log.where((F.col("event_type") == "feedback") & F.col("rating").isNotNull())
    aggs = [F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("users"),
            F.avg("rating").alias("mean_rating"),
            F.avg(F.when(F.col("rating") >= 4, 1.0).otherwise(0.0)).alias("high_share")]
    rows = per_arm_and_total(fb, "model", aggs, [*ARMS, "all"])
    rows = rows.select("arm", F.coalesce("ratings", F.lit(0)).alias("ratings"),
                       F.coalesce("users", F.lit(0)).alias("users"), "mean_rating", "high_share")
    return rows.select("arm", F.col("ratings").cast("long"), F.col("users").cast("long"),
                       F.col("mean_rating").cast("double"), F.col("high_share").cast("double"))
