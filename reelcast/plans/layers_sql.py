"""Reference SQL (DuckDB dialect) for document, split, feature and drift jobs."""

from reelcast.plans.stream_events_sql import CLASSIFIED_LINES_SQL, MOVIES_CTE, SILVER_CTE

_UNUM = ("CASE WHEN json_type(j, '$.{f}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$.{f}')::DOUBLE "
         "WHEN json_type(j, '$.{f}') = 'VARCHAR' THEN TRY_CAST(j->>'$.{f}' AS DOUBLE) END")
_AGE = f"CASE WHEN isnan({_UNUM.format(f='age')}) THEN NULL ELSE {_UNUM.format(f='age')} END"


def _absent(f: str) -> str:
    return f"(json_type(j, '$.{f}') IS NULL OR json_type(j, '$.{f}') = 'NULL')"


USER_DOCS_CTE = f"""
WITH udocs AS (
  SELECT regexp_replace(doc_key, '^user_', '') AS entity_id, TRY_CAST(doc AS JSON) AS j0 FROM user_docs
), u AS (
  SELECT entity_id, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM udocs
), checked AS (
  SELECT entity_id, j, trunc({_AGE}) AS age_num,
    CASE WHEN j IS NULL THEN ['no document'] ELSE list_filter([
      CASE WHEN {_absent('id')} OR (json_type(j, '$.id') = 'VARCHAR' AND j->>'$.id' = '') THEN 'missing id' END,
      CASE WHEN NOT {_absent('age')} AND ({_AGE} IS NULL OR {_AGE} < 0) THEN 'invalid age' END,
      CASE WHEN NOT {_absent('id')} AND j->>'$.id' <> entity_id THEN 'id mismatch' END
    ], lambda x: x IS NOT NULL) END AS errors,
    CASE WHEN j IS NULL THEN []::VARCHAR[] ELSE list_filter([
      CASE WHEN {_absent('age')} THEN 'missing age' END,
      CASE WHEN {_absent('gender')} THEN 'missing gender' END,
      CASE WHEN {_absent('occupation')} THEN 'missing occupation' END,
      CASE WHEN {_absent('zip_code')} THEN 'missing zip_code' END,
      CASE WHEN NOT {_absent('age')} AND ({_AGE} < 13 OR {_AGE} > 120)
           THEN 'unusual age' END,
      CASE WHEN NOT {_absent('gender')} AND j->>'$.gender' <> ''
           AND j->>'$.gender' NOT IN ('M', 'F', 'Male', 'Female', 'Other', 'Non-binary') THEN 'unusual gender' END,
      CASE WHEN NOT {_absent('zip_code')} AND length(j->>'$.zip_code') NOT IN (5, 10) THEN 'unusual zip' END
    ], lambda x: x IS NOT NULL) END AS warnings
  FROM u
)
"""

VALIDATE_USER_DOCS_SQL = USER_DOCS_CTE + """
SELECT 'user' AS entity_type, entity_id, len(errors) = 0 AS is_valid, errors, warnings FROM checked
"""

USER_DIMENSION_SQL = USER_DOCS_CTE + """
SELECT entity_id AS user_id, CAST(age_num AS INTEGER) AS age,
  CASE WHEN json_type(j, '$.gender') = 'VARCHAR' THEN j->>'$.gender' END AS gender,
  CASE WHEN json_type(j, '$.occupation') = 'VARCHAR' THEN j->>'$.occupation' END AS occupation,
  CASE WHEN json_type(j, '$.zip_code') = 'VARCHAR' THEN j->>'$.zip_code' END AS zip_code
FROM checked WHERE j IS NOT NULL
"""

COMMON_ISSUES_SQL = USER_DOCS_CTE + """
, msgs AS (
  SELECT 'error' AS severity, unnest(errors) AS message FROM checked
  UNION ALL SELECT 'warning', unnest(warnings) FROM checked
), counts AS (SELECT severity, message, count(*) AS n FROM msgs GROUP BY 1, 2)
SELECT severity, rank::INTEGER AS rank, message, n FROM (
  SELECT *, row_number() OVER (PARTITION BY severity ORDER BY n DESC, message) AS rank FROM counts)
WHERE rank <= 3
"""

EVENTS_BETWEEN_SQL = CLASSIFIED_LINES_SQL + """
SELECT msg_offset, ts, user_id, movie_id, minute, rating, status, response_ms, result_raw FROM events
WHERE event_type = 'rating' AND ts BETWEEN TIMESTAMP '2026-01-05 00:00:00' AND TIMESTAMP '2026-01-31 23:59:59.999999'
  AND ts BETWEEN TIMESTAMP '1970-01-01' AND TIMESTAMP '2100-01-01'
"""

SPLIT_CTE = SILVER_CTE + """
, ranked AS (
  SELECT user_id, movie_id, rating, "timestamp",
    row_number() OVER (ORDER BY "timestamp", user_id, movie_id) - 1 AS r, count(*) OVER () AS n FROM silver)
, split AS (
  SELECT user_id, movie_id, rating, "timestamp",
    CASE WHEN r < floor(n * 0.8) THEN 'train' ELSE 'test' END AS split FROM ranked)
, train AS (SELECT * FROM split WHERE split = 'train')
, test AS (SELECT * FROM split WHERE split = 'test')
"""

TEMPORAL_SPLIT_SQL = CLASSIFIED_LINES_SQL + SPLIT_CTE + "SELECT * FROM split"

INDEX_MAPPINGS_SQL = CLASSIFIED_LINES_SQL + SILVER_CTE + """
SELECT 'user' AS kind, id, (row_number() OVER (ORDER BY f, id) - 1)::INTEGER AS idx, n FROM (
  SELECT user_id AS id, min("timestamp") AS f, count(*) AS n FROM silver GROUP BY 1)
UNION ALL
SELECT 'movie', id, (row_number() OVER (ORDER BY f, id) - 1)::INTEGER, n FROM (
  SELECT movie_id AS id, min("timestamp") AS f, count(*) AS n FROM silver GROUP BY 1)
"""

GLOBAL_BIAS_STATS_SQL = CLASSIFIED_LINES_SQL + SILVER_CTE + """
, mu AS (SELECT avg(rating) AS mu FROM silver)
SELECT 'user' AS kind, user_id AS id, count(*) AS n, avg(rating) - any_value(mu) AS bias, any_value(mu) AS mu
FROM silver, mu GROUP BY user_id
UNION ALL
SELECT 'movie', movie_id, count(*), avg(rating) - any_value(mu), any_value(mu) FROM silver, mu GROUP BY movie_id
"""

POPULAR_MOVIES_SQL = CLASSIFIED_LINES_SQL + SILVER_CTE + """
SELECT row_number() OVER (ORDER BY score DESC, movie_id)::INTEGER AS rank, movie_id, n, mean_rating, score FROM (
  SELECT movie_id, n, mean_rating, n * mean_rating AS score FROM (
    SELECT movie_id, count(*) AS n,
      round_even(sum(rating)::DECIMAL(38, 10) / count(*), 2)::DOUBLE AS mean_rating
    FROM silver GROUP BY movie_id))
ORDER BY score DESC, movie_id LIMIT 50
"""

RATING_BASELINE_SQL = CLASSIFIED_LINES_SQL + SILVER_CTE + """
, b AS (SELECT * FROM silver WHERE "timestamp" >= TIMESTAMP '2026-01-05' AND "timestamp" < TIMESTAMP '2026-02-02')
, s AS (
  SELECT avg(rating) AS mean, stddev_samp(rating) AS std, quantile_cont(rating, 0.25) AS p25,
    quantile_cont(rating, 0.5) AS p50, quantile_cont(rating, 0.75) AS p75, quantile_cont(rating, 0.9) AS p90,
    count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies FROM b)
SELECT h.rating, h.value_count, s.mean, s.std, s.p25, s.p50, s.p75, s.p90, s.rows, s.users, s.movies,
  CASE WHEN s.rows > 0 THEN 1 - s.rows / (s.users * s.movies) END AS sparsity
FROM (SELECT rating, count(*) AS value_count FROM b GROUP BY 1) h, s
"""

_FACTORS = "[((('0x' || substr(md5({c}), 1, 7))::BIGINT * p) % 17 - 8) / 16.0 FOR p IN [3, 5, 7, 11]]"

STAND_IN_CTE = SPLIT_CTE + f"""
, mu AS (SELECT avg(rating) AS mu FROM train)
, ub AS (SELECT user_id, avg(rating) - any_value(mu) AS bu, {_FACTORS.format(c='user_id')} AS pu
         FROM train, mu GROUP BY user_id)
, ib AS (SELECT movie_id, avg(rating) - any_value(mu) AS bi, {_FACTORS.format(c='movie_id')} AS qi
         FROM train, mu GROUP BY movie_id)
"""

SVD_PREDICT_RATINGS_SQL = CLASSIFIED_LINES_SQL + STAND_IN_CTE + """
, preds AS (
  SELECT t.user_id, t.movie_id, t.rating,
    CASE WHEN ub.bu IS NULL OR ib.bi IS NULL THEN mu.mu
         ELSE least(greatest(mu.mu + ub.bu + ib.bi + list_dot_product(ub.pu, ib.qi), 1), 5) END AS prediction
  FROM test t CROSS JOIN mu LEFT JOIN ub USING (user_id) LEFT JOIN ib USING (movie_id))
SELECT * FROM preds
"""

RMSE_EVAL_SQL = SVD_PREDICT_RATINGS_SQL.replace(
    "SELECT * FROM preds", "SELECT count(*) AS n, sqrt(avg(power(prediction - rating, 2))) AS rmse FROM preds")

SVD_TOP_N_SQL = CLASSIFIED_LINES_SQL + STAND_IN_CTE + """
, users AS (SELECT DISTINCT user_id FROM test WHERE user_id IN (SELECT user_id FROM train))
, scored AS (
  SELECT u.user_id, ib.movie_id, mu.mu + ub.bu + ib.bi + list_dot_product(ub.pu, ib.qi) AS score
  FROM users u JOIN ub USING (user_id) CROSS JOIN ib CROSS JOIN mu)
SELECT user_id, rank::INTEGER AS rank, movie_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM scored)
WHERE rank <= 20
"""

COLD_START_LISTS_SQL = CLASSIFIED_LINES_SQL + SPLIT_CTE + """
, pool AS (
  SELECT row_number() OVER (ORDER BY score DESC, movie_id) AS prank, movie_id FROM (
    SELECT movie_id, count(*) * round_even(sum(rating)::DECIMAL(38, 10) / count(*), 2)::DOUBLE AS score
    FROM train GROUP BY movie_id) ORDER BY score DESC, movie_id LIMIT 50)
, cold AS (SELECT DISTINCT user_id FROM test WHERE user_id NOT IN (SELECT user_id FROM train))
, drawn AS (
  SELECT c.user_id, p.movie_id, p.prank, md5(c.user_id || '|' || p.movie_id) AS h,
    (SELECT count(*) FROM pool) AS k FROM cold c CROSS JOIN pool p)
SELECT user_id, rank::INTEGER AS rank, movie_id FROM (
  SELECT user_id, movie_id,
    CASE WHEN k <= 20 THEN prank ELSE row_number() OVER (PARTITION BY user_id ORDER BY h) END AS rank FROM drawn)
WHERE rank <= 20
"""

CONTENT_CTE = MOVIES_CTE + """
, gold_train AS (
  SELECT t.user_id, t.movie_id, t.rating, m.genres, m.vote_average, m.popularity
  FROM train t LEFT JOIN movies m USING (movie_id))
, gsum AS (
  SELECT user_id, g AS genre, sum(greatest(coalesce(rating, 3), 3)) AS s
  FROM (SELECT user_id, rating, unnest(genres) AS g FROM gold_train) GROUP BY 1, 2)
, gw AS (SELECT user_id, genre, s / sum(s) OVER (PARTITION BY user_id) AS weight FROM gsum)
, prof AS (
  SELECT user_id, genre, weight FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, genre) AS rk FROM gw) WHERE rk <= 10)
, taste AS (
  SELECT user_id,
    avg(vote_average) FILTER (WHERE vote_average > 0 AND NOT isnan(vote_average)) AS q,
    avg(popularity) FILTER (WHERE popularity > 0 AND NOT isnan(popularity)) AS p
  FROM gold_train GROUP BY 1)
, gpart AS (
  SELECT t.user_id, t.movie_id, sum(coalesce(pr.weight, 0)) AS gs
  FROM test t JOIN movies m USING (movie_id) CROSS JOIN unnest(m.genres) AS u(g)
  LEFT JOIN prof pr ON pr.user_id = t.user_id AND pr.genre = u.g
  GROUP BY 1, 2)
, content AS (
  SELECT t.user_id, t.movie_id, t.rating,
    CASE WHEN m.movie_id IS NULL THEN 0.0 ELSE
      2 * coalesce(gp.gs, 0)
      + CASE WHEN ta.q IS NOT NULL AND m.vote_average > 0 AND NOT isnan(m.vote_average)
             THEN 0.5 * greatest(0, 1 - abs(m.vote_average - ta.q) / 5) ELSE 0 END
      + CASE WHEN ta.p IS NOT NULL AND m.popularity > 0 AND NOT isnan(m.popularity)
             THEN 0.3 * greatest(0, 1 - abs(ln(1 + m.popularity) - ln(1 + ta.p)) / 5) ELSE 0 END
    END AS score
  FROM test t LEFT JOIN movies m USING (movie_id) LEFT JOIN gpart gp USING (user_id, movie_id)
  LEFT JOIN taste ta USING (user_id))
"""

CONTENT_SCORES_SQL = CLASSIFIED_LINES_SQL + SPLIT_CTE + CONTENT_CTE + """
SELECT user_id, movie_id, score FROM content
"""

HYBRID_PREDICT_RATINGS_SQL = CLASSIFIED_LINES_SQL + STAND_IN_CTE + CONTENT_CTE + """
SELECT c.user_id, c.movie_id, c.rating,
  CASE WHEN ub.bu IS NULL OR ib.bi IS NULL THEN mu.mu
       ELSE least(greatest(mu.mu + ub.bu + ib.bi + list_dot_product(ub.pu, ib.qi) + 0.25 * c.score, 1), 5)
  END AS prediction
FROM content c CROSS JOIN mu LEFT JOIN ub USING (user_id) LEFT JOIN ib USING (movie_id)
"""

HYBRID_TOP_N_SQL = CLASSIFIED_LINES_SQL + STAND_IN_CTE + CONTENT_CTE + """
, users AS (SELECT DISTINCT user_id FROM test WHERE user_id IN (SELECT user_id FROM train))
, cand AS (
  SELECT u.user_id, ib.movie_id FROM users u CROSS JOIN ib
  WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = u.user_id AND t.movie_id = ib.movie_id))
, cg AS (
  SELECT c.user_id, c.movie_id, sum(coalesce(pr.weight, 0)) AS gs
  FROM cand c JOIN movies m USING (movie_id) CROSS JOIN unnest(m.genres) AS u(g)
  LEFT JOIN prof pr ON pr.user_id = c.user_id AND pr.genre = u.g GROUP BY 1, 2)
, scored AS (
  SELECT c.user_id, c.movie_id,
    mu.mu + ub.bu + ib.bi + list_dot_product(ub.pu, ib.qi) + 0.25 * (
      2 * coalesce(cg.gs, 0)
      + CASE WHEN m.vote_average > 0 AND NOT isnan(m.vote_average)
             THEN 0.5 * greatest(0, 1 - abs(m.vote_average - coalesce(ta.q, 5.0)) / 5) ELSE 0 END
      + CASE WHEN m.popularity > 0 AND NOT isnan(m.popularity)
             THEN 0.3 * greatest(0, 1 - abs(ln(1 + m.popularity) - ln(1 + coalesce(ta.p, 1.0))) / 5) ELSE 0 END)
    - 0.2 * ln(1 + greatest(coalesce(m.popularity, 0), 0)) AS score
  FROM cand c CROSS JOIN mu JOIN ub USING (user_id) JOIN ib USING (movie_id)
  LEFT JOIN movies m USING (movie_id) LEFT JOIN cg USING (user_id, movie_id) LEFT JOIN taste ta USING (user_id))
SELECT user_id, rank::INTEGER AS rank, movie_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM scored)
WHERE rank <= 20
"""

_GOLD = """
, gold AS (SELECT s.user_id, s.movie_id, s.rating, m.genres, m.vote_average, m.popularity
           FROM silver s LEFT JOIN movies m USING (movie_id))
"""

GENRE_PROFILES_SQL = CLASSIFIED_LINES_SQL + SILVER_CTE + MOVIES_CTE + _GOLD + """
, gs AS (
  SELECT user_id, g AS genre, sum(greatest(coalesce(rating, 3), 3)) AS s
  FROM (SELECT user_id, rating, unnest(genres) AS g FROM gold) GROUP BY 1, 2)
SELECT user_id, genre, weight, rank::INTEGER AS rank FROM (
  SELECT user_id, genre, weight, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, genre) AS rank
  FROM (SELECT user_id, genre, s / sum(s) OVER (PARTITION BY user_id) AS weight FROM gs))
WHERE rank <= 10
"""

TASTE_PROFILES_SQL = CLASSIFIED_LINES_SQL + SILVER_CTE + MOVIES_CTE + _GOLD + """
SELECT user_id,
  avg(vote_average) FILTER (WHERE vote_average > 0 AND NOT isnan(vote_average)) AS avg_quality,
  avg(popularity) FILTER (WHERE popularity > 0 AND NOT isnan(popularity)) AS avg_popularity
FROM gold GROUP BY user_id
"""

_INDEXES = """
, umap AS (SELECT user_id, (row_number() OVER (ORDER BY f, user_id) - 1)::INTEGER AS user_idx
           FROM (SELECT user_id, min("timestamp") AS f FROM silver GROUP BY 1))
, imap AS (SELECT movie_id, (row_number() OVER (ORDER BY f, movie_id) - 1)::INTEGER AS item_idx
           FROM (SELECT movie_id, min("timestamp") AS f FROM silver GROUP BY 1))
, matrix AS (SELECT user_idx, item_idx, sum(rating)::DOUBLE AS value
             FROM silver JOIN umap USING (user_id) JOIN imap USING (movie_id) GROUP BY 1, 2)
"""

RATING_MATRIX_SQL = CLASSIFIED_LINES_SQL + SILVER_CTE + _INDEXES + "SELECT * FROM matrix"

RESIDUAL_MATRIX_SQL = CLASSIFIED_LINES_SQL + SILVER_CTE + _INDEXES + """
, mu AS (SELECT avg(rating) AS mu FROM silver)
, bu AS (SELECT user_idx, avg(rating) - any_value(mu) AS bu FROM silver JOIN umap USING (user_id), mu GROUP BY 1)
, bi AS (SELECT item_idx, avg(rating) - any_value(mu) AS bi FROM silver JOIN imap USING (movie_id), mu GROUP BY 1)
SELECT user_idx, item_idx, value - mu - bu - bi AS residual FROM matrix JOIN bu USING (user_idx)
  JOIN bi USING (item_idx) CROSS JOIN mu
"""

USER_HISTORY_SQL = CLASSIFIED_LINES_SQL + SPLIT_CTE + "SELECT user_id, movie_id, rating FROM train"

_VALID_USERS = """
, vreq AS (
  SELECT CASE WHEN regexp_matches(trim(raw_user_id), '^[0-9]+$') AND TRY_CAST(trim(raw_user_id) AS HUGEINT) > 0
              AND TRY_CAST(trim(raw_user_id) AS HUGEINT) <= 9223372036854775807
              THEN TRY_CAST(trim(raw_user_id) AS BIGINT) END AS uid,
    CASE WHEN raw_n IS NULL THEN 20 WHEN regexp_matches(trim(raw_n), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(raw_n) AS INTEGER) END AS n
  FROM rec_requests)
, valid_users AS (SELECT DISTINCT CAST(uid AS VARCHAR) AS user_id FROM vreq
                  WHERE uid IS NOT NULL AND n BETWEEN 1 AND 100)
"""

METADATA_POPULAR_COLD_START_SQL = CLASSIFIED_LINES_SQL + SPLIT_CTE + MOVIES_CTE + _VALID_USERS + """
, top AS (
  SELECT movie_id, popularity, row_number() OVER (ORDER BY popularity DESC, movie_id) AS rank FROM (
    SELECT DISTINCT t.movie_id, coalesce(m.popularity, 0.0) AS popularity FROM train t LEFT JOIN movies m USING (movie_id)))
SELECT v.user_id, top.rank::INTEGER AS rank, top.movie_id, top.popularity
FROM valid_users v CROSS JOIN top
WHERE top.rank <= 20 AND v.user_id NOT IN (SELECT user_id FROM train)
"""

POPULAR_FALLBACK_SQL = CLASSIFIED_LINES_SQL + STAND_IN_CTE + _VALID_USERS + """
, listed AS (SELECT DISTINCT user_id FROM test WHERE user_id IN (SELECT user_id FROM train))
, pop AS (
  SELECT row_number() OVER (ORDER BY score DESC, movie_id) AS rank, movie_id FROM (
    SELECT movie_id, count(*) * round_even(sum(rating)::DECIMAL(38, 10) / count(*), 2)::DOUBLE AS score
    FROM silver GROUP BY movie_id))
SELECT v.user_id, pop.rank::INTEGER AS rank, pop.movie_id FROM valid_users v CROSS JOIN pop
WHERE pop.rank <= 20 AND v.user_id NOT IN (SELECT user_id FROM listed)
"""
