"""Reference SQL (DuckDB dialect) for the experiment and serving jobs."""

ARM_REQUEST_STATS_SQL = """
SELECT model, count(*) AS total, count(*) FILTER (WHERE coalesce(success, false)) AS successful,
  count(*) - count(*) FILTER (WHERE coalesce(success, false)) AS failed,
  count(*) FILTER (WHERE coalesce(success, false)) / count(*) AS success_rate,
  avg(response_time_ms) FILTER (WHERE coalesce(success, false)) AS mean_latency_ms,
  avg(n_returned) FILTER (WHERE coalesce(success, false)) AS mean_returned
FROM ab_log WHERE event_type IS NULL AND model IS NOT NULL GROUP BY model
"""

ASSIGNMENT_AUDIT_SQL = """
WITH ok AS (SELECT * FROM ab_log WHERE event_type IS NULL AND coalesce(success, false) AND model IS NOT NULL),
both_arms AS (SELECT count(*) AS total_users, count(*) FILTER (WHERE n > 1) AS users_in_both
  FROM (SELECT user_id, count(DISTINCT model) AS n FROM ok GROUP BY 1))
SELECT model, count(DISTINCT user_id) AS users, count(*) AS requests,
  any_value(total_users) AS total_users, any_value(users_in_both) AS users_in_both,
  any_value(users_in_both) = 0 AS pass
FROM ok, both_arms GROUP BY model
"""

TELEMETRY_AUDIT_SQL = """
WITH s AS (SELECT * FROM ab_log WHERE event_type IS NULL)
SELECT 'user_id' AS field, count(*) AS records, count(*) FILTER (WHERE user_id IS NULL) AS missing,
  count(*) FILTER (WHERE user_id IS NULL) = 0 AS present FROM s
UNION ALL SELECT 'model', count(*), count(*) FILTER (WHERE model IS NULL), count(*) FILTER (WHERE model IS NULL) = 0 FROM s
UNION ALL SELECT 'recommendations', count(*), count(*) FILTER (WHERE recommendations IS NULL),
  count(*) FILTER (WHERE recommendations IS NULL) = 0 FROM s
UNION ALL SELECT 'timestamp', count(*), count(*) FILTER (WHERE "timestamp" IS NULL),
  count(*) FILTER (WHERE "timestamp" IS NULL) = 0 FROM s
"""

_LISTS = """
WITH lists AS (
  SELECT row_number() OVER () AS list_id, user_id, model, recommendations FROM ab_log
  WHERE event_type IS NULL AND coalesce(success, false) AND coalesce(len(recommendations), 0) > 0
), items AS (
  SELECT list_id, user_id, model, unnest(generate_series(1, len(recommendations))) AS position,
    unnest(recommendations) AS movie_id FROM lists
)
"""

CTR_BY_ARM_SQL = _LISTS + """
, clicks AS (SELECT DISTINCT user_id, movie_id, model FROM responses WHERE interaction_type = 'click')
, marked AS (
  SELECT i.*, EXISTS (SELECT 1 FROM clicks c WHERE c.user_id = i.user_id AND c.movie_id = i.movie_id) AS c_all,
    EXISTS (SELECT 1 FROM clicks c WHERE c.user_id = i.user_id AND c.movie_id = i.movie_id AND c.model = i.model) AS c_arm
  FROM items i)
, rows AS (
  SELECT model AS arm, count(*) AS impressions, count(*) FILTER (WHERE c_arm) AS clicks FROM marked
  WHERE model IN ('A', 'B') GROUP BY 1
  UNION ALL SELECT 'all', count(*), count(*) FILTER (WHERE c_all) FROM marked)
SELECT s.arm, coalesce(impressions, 0)::BIGINT AS impressions, coalesce(clicks, 0)::BIGINT AS clicks,
  CASE WHEN coalesce(impressions, 0) > 0 THEN round(100.0 * clicks / impressions, 2) ELSE 0.0 END AS ctr
FROM (VALUES ('A'), ('B'), ('all')) s(arm) LEFT JOIN rows USING (arm)
"""

ONLINE_PRECISION_AT_K_SQL = _LISTS + """
, resp AS (SELECT DISTINCT user_id, movie_id, model FROM responses)
, marked AS (
  SELECT i.*, EXISTS (SELECT 1 FROM resp r WHERE r.user_id = i.user_id AND r.movie_id = i.movie_id) AS h_all,
    EXISTS (SELECT 1 FROM resp r WHERE r.user_id = i.user_id AND r.movie_id = i.movie_id AND r.model = i.model) AS h_arm
  FROM items i WHERE position <= 10)
, per_list AS (
  SELECT list_id, any_value(model) AS model, count(*) FILTER (WHERE h_arm) / 10.0 AS p_arm,
    count(*) FILTER (WHERE h_all) / 10.0 AS p_all FROM marked GROUP BY list_id)
, rows AS (
  SELECT model AS arm, count(*) AS lists, avg(p_arm) AS m, stddev_pop(p_arm) AS s FROM per_list
  WHERE model IN ('A', 'B') GROUP BY 1
  UNION ALL SELECT 'all', count(*), avg(p_all), stddev_pop(p_all) FROM per_list)
SELECT s.arm, coalesce(lists, 0)::BIGINT AS lists, round(coalesce(m, 0), 4) AS mean_precision,
  round(coalesce(rows.s, 0), 4) AS std_precision
FROM (VALUES ('A'), ('B'), ('all')) s(arm) LEFT JOIN rows USING (arm)
"""

WTR_BY_ARM_SQL = """
WITH longest AS (
  SELECT user_id, movie_id, arg_min(watch_duration_minutes, (-watch_duration_minutes, "timestamp")) AS duration,
    arg_min("timestamp", (-watch_duration_minutes, "timestamp")) AS view_ts
  FROM viewings GROUP BY 1, 2
), flagged AS (
  SELECT i.model, coalesce(l.duration >= 20, false) AS w,
    coalesce(l.duration >= 20 AND l.view_ts <= i."timestamp" + INTERVAL 7 DAY, false) AS iw, l.duration
  FROM impressions i LEFT JOIN longest l USING (user_id, movie_id)
), rows AS (
  SELECT model AS arm, count(*) AS impressions, count(*) FILTER (WHERE w) AS watched,
    count(*) FILTER (WHERE iw) AS in_window, avg(duration) FILTER (WHERE iw) AS mean_minutes
  FROM flagged WHERE model IN ('A', 'B') GROUP BY 1
  UNION ALL SELECT 'all', count(*), count(*) FILTER (WHERE w), count(*) FILTER (WHERE iw),
    avg(duration) FILTER (WHERE iw) FROM flagged
)
SELECT s.arm AS model, coalesce(impressions, 0)::BIGINT AS impressions, coalesce(watched, 0)::BIGINT AS watched,
  coalesce(in_window, 0)::BIGINT AS in_window,
  CASE WHEN impressions > 0 THEN 100.0 * watched / impressions ELSE 0.0 END AS watch_rate,
  CASE WHEN impressions > 0 THEN 100.0 * in_window / impressions ELSE 0.0 END AS wtr,
  mean_minutes
FROM (VALUES ('A'), ('B'), ('all')) s(arm) LEFT JOIN rows USING (arm)
"""

LIST_DIVERSITY_SQL = """
SELECT (SELECT count(*) FROM served_lists) AS lists,
  (SELECT count(DISTINCT item_id) FROM (SELECT unnest(topk).item_id AS item_id FROM served_lists)) AS distinct_items
"""

LATENCY_SUMMARY_SQL = """
SELECT count(*) AS n, avg(latency_ms) AS mean_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
  quantile_cont(latency_ms, 0.5) AS median_ms, min(latency_ms) AS min_ms, max(latency_ms) AS max_ms,
  1000.0 / avg(latency_ms) AS requests_per_s, count(*) FILTER (WHERE latency_ms > 600) AS over_600
FROM served_lists
"""

SERVED_LIST_TEXT_SQL = """
SELECT request_id, arg_min(user_id, ts) AS user_id, coalesce(len(arg_min(topk, ts)), 0)::INTEGER AS n_items,
  coalesce(array_to_string(list_transform(arg_min(topk, ts), lambda x: x.item_id), ','), '') AS list_text
FROM served_lists GROUP BY request_id
"""

PREDICTION_LINEAGE_SQL = """
WITH one AS (
  SELECT request_id, min(ts) AS ts, arg_min(user_id, o) AS user_id, arg_min(model_version, o) AS model_version,
    arg_min(pipeline_git_commit, o) AS pipeline_git_commit
  FROM (SELECT *, (ts, coalesce(model_version, ''), coalesce(pipeline_git_commit, ''), coalesce(user_id, '')) AS o
        FROM served_lists) GROUP BY request_id)
SELECT one.*, c.training_commit, c.training_data_manifest, c.created_at
FROM one LEFT JOIN model_cards c USING (model_version)
"""

AVAILABILITY_SQL = """
SELECT target, date_trunc('hour', ts) AS hour, count(*) AS probes,
  count(*) FILTER (WHERE coalesce(http_status = 200 AND body_status = 'healthy' AND model_loaded, false)) AS up,
  count(*) FILTER (WHERE coalesce(http_status = 200 AND body_status = 'healthy' AND model_loaded, false)) / count(*) AS availability
FROM health_probes GROUP BY 1, 2
"""

VALIDATE_REQUESTS_SQL = """
WITH p AS (
  SELECT req_id, trim(raw_user_id) AS uid, raw_n, trim(raw_n) AS tn, params FROM rec_requests
), q AS (
  SELECT req_id, params,
    CASE WHEN regexp_matches(uid, '^[0-9]+$') AND TRY_CAST(uid AS HUGEINT) > 0
              AND TRY_CAST(uid AS HUGEINT) <= 9223372036854775807 THEN TRY_CAST(uid AS BIGINT) END AS user_id,
    CASE WHEN raw_n IS NULL THEN 20 WHEN regexp_matches(tn, '^[+-]?[0-9]+$') THEN TRY_CAST(tn AS INTEGER) END AS n
  FROM p
)
SELECT req_id, user_id, n,
  CASE WHEN user_id IS NULL THEN 'INVALID_USER_ID' WHEN n IS NULL OR n < 1 OR n > 100 THEN 'INVALID_PARAMETER' END AS error_code,
  CASE WHEN len(list_filter(map_keys(params), lambda k: k <> 'n')) > 0 THEN 'UNEXPECTED_PARAMETERS' END AS warning
FROM q
"""

FEEDBACK_BY_ARM_SQL = """
WITH fb AS (SELECT * FROM ab_log WHERE event_type = 'feedback' AND rating IS NOT NULL),
rows AS (
  SELECT model AS arm, count(*) AS ratings, count(DISTINCT user_id) AS users, avg(rating) AS mean_rating,
    avg(CASE WHEN rating >= 4 THEN 1.0 ELSE 0.0 END) AS high_share FROM fb WHERE model IN ('A', 'B') GROUP BY 1
  UNION ALL
  SELECT 'all', count(*), count(DISTINCT user_id), avg(rating), avg(CASE WHEN rating >= 4 THEN 1.0 ELSE 0.0 END) FROM fb)
SELECT s.arm, coalesce(ratings, 0)::BIGINT AS ratings, coalesce(users, 0)::BIGINT AS users, mean_rating, high_share
FROM (VALUES ('A'), ('B'), ('all')) s(arm) LEFT JOIN rows USING (arm)
"""
