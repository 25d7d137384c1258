"""Reference SQL (DuckDB dialect) for the stream jobs, over tables registered
as views under their own names. Used by the tests to check the Spark jobs."""

# Unicode white space, as stripped from each field of a line.
_WS = (r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


CLASSIFIED_LINES_SQL = f"""
WITH s1 AS (
  SELECT msg_offset, value, {_strip('value')} AS line FROM log_lines
), s2 AS (
  SELECT msg_offset, value,
    regexp_matches(line, '(?s)^[^,]*,[^,]*,') AS three,
    {_strip("regexp_extract(line, '(?s)^([^,]*)', 1)")} AS t,
    {_strip("regexp_extract(line, '(?s)^[^,]*,([^,]*)', 1)")} AS u,
    {_strip("regexp_extract(line, '(?s)^[^,]*,[^,]*,(.*)$', 1)")} AS rest
  FROM s1
), s3 AS (
  SELECT *,
    three AND t <> '' AND u <> '' AS split_ok,
    CASE WHEN regexp_matches(t, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})[T ](\\d{{2}}:\\d{{2}}:\\d{{2}})(\\.\\d{{1,6}})?\\d*(Z|[+-]\\d{{2}}:\\d{{2}})?$')
      THEN timezone('UTC', TRY_CAST(CASE WHEN t LIKE '%Z' OR substr(t, -6, 1) IN ('+', '-') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ))
    END AS ts0,
    regexp_extract(rest, 'GET /data/m/([^/]+)/(\\d+)\\.mpg', 1) AS w_movie,
    regexp_extract(rest, 'GET /data/m/([^/]+)/(\\d+)\\.mpg', 2) AS w_minute,
    regexp_extract(rest, 'GET /rate/([^=]+)=([1-5])', 1) AS r_movie,
    regexp_extract(rest, 'GET /rate/([^=]+)=([1-5])', 2) AS r_value,
    (contains(rest, 'status') OR contains(rest, 'result:') OR contains(rest, 'recommendation request')) AS is_req
  FROM s2
), s4 AS (
  SELECT *,
    CASE WHEN split_ok THEN ts0 END AS ts,
    CASE WHEN w_minute <> '' THEN 'watch' WHEN r_value <> '' THEN 'rating' WHEN is_req THEN 'request' END AS kind
  FROM s3
), classified AS (
  SELECT msg_offset, value,
    CASE WHEN NOT split_ok THEN 'split' WHEN ts IS NULL THEN 'time' WHEN kind IS NULL THEN 'kind' END AS reason,
    kind, ts, u AS user_id,
    CASE WHEN kind = 'watch' THEN {_strip('w_movie')} WHEN kind = 'rating' THEN {_strip('r_movie')} END AS movie_id,
    CASE WHEN kind = 'watch' THEN TRY_CAST(w_minute AS INTEGER) END AS minute,
    CASE WHEN kind = 'rating' THEN TRY_CAST(r_value AS INTEGER) END AS rating,
    CASE WHEN kind = 'request' THEN TRY_CAST(NULLIF(regexp_extract(rest, 'status\\s+(\\d+)', 1), '') AS INTEGER) END AS status,
    CASE WHEN kind = 'request' THEN TRY_CAST(NULLIF(regexp_extract(rest, '(\\d+)\\s+ms', 1), '') AS INTEGER) END AS response_ms,
    CASE WHEN kind = 'request' THEN
      CASE WHEN strpos(rest, 'result:') > 0
        THEN {_strip(f"regexp_replace({_strip('substr(rest, strpos(rest, ' + chr(39) + 'result:' + chr(39) + ') + 7)')}, ',\\s+\\d+\\s+ms\\s*$', '')")}
        ELSE '' END
    END AS result_raw
  FROM s4
), events AS (
  SELECT msg_offset, kind AS event_type, ts, user_id, movie_id, minute, rating, status, response_ms, result_raw
  FROM classified WHERE reason IS NULL
), impressions AS (
  SELECT msg_offset, ts, user_id, pos AS position, movie_id FROM (
    SELECT msg_offset, ts, user_id,
      unnest(generate_series(1, len(l))) AS pos, unnest(l) AS movie_id
    FROM (
      SELECT msg_offset, ts, user_id,
        list_filter(list_transform(string_split(result_raw, ','), lambda x: {_strip('x')}), lambda x: x <> '') AS l
      FROM events WHERE event_type = 'request' AND {_strip('result_raw')} <> ''
    )
  )
), watches AS (
  SELECT msg_offset, ts, user_id, movie_id, minute FROM events WHERE event_type = 'watch'
), watch_summary AS (
  SELECT user_id, movie_id, min(ts) AS first_watch, count(*) AS minutes
  FROM watches GROUP BY 1, 2 HAVING count(*) >= 20
), attributed AS (
  SELECT i.msg_offset, i.position, i.user_id, i.movie_id, i.ts, w.first_watch, w.minutes,
    epoch_us(w.first_watch) / 1e6 - epoch_us(i.ts) / 1e6 AS delay_s,
    coalesce(w.first_watch >= i.ts AND w.first_watch <= i.ts + INTERVAL 7 DAY, false) AS watched_through,
    CASE WHEN substr(md5(i.user_id), 32, 1) IN ('0','2','4','6','8','a','c','e') THEN 'A' ELSE 'B' END AS arm
  FROM impressions i LEFT JOIN watch_summary w USING (user_id, movie_id)
  WHERE i.ts BETWEEN TIMESTAMP '1970-01-01' AND TIMESTAMP '2100-01-01'
)
"""

PARSED_EVENTS_SQL = CLASSIFIED_LINES_SQL + "SELECT * FROM events"

LINE_REJECTS_SQL = CLASSIFIED_LINES_SQL + (
    "SELECT msg_offset, reason, value FROM classified WHERE reason IS NOT NULL")

IMPRESSIONS_SQL = CLASSIFIED_LINES_SQL + "SELECT * FROM impressions"

WATCH_SUMMARY_SQL = CLASSIFIED_LINES_SQL + "SELECT * FROM watch_summary"

WATCH_THROUGH_BY_ARM_SQL = CLASSIFIED_LINES_SQL + """
, spine AS (SELECT * FROM (VALUES ('A'), ('B'), ('all')) v(arm))
, counts AS (
  SELECT arm, count(*) AS impressions, count(*) FILTER (WHERE watched_through) AS watched
  FROM attributed GROUP BY arm
  UNION ALL
  SELECT 'all', count(*), count(*) FILTER (WHERE watched_through) FROM attributed
)
SELECT s.arm, coalesce(c.impressions, 0)::BIGINT AS impressions, coalesce(c.watched, 0)::BIGINT AS watched,
  CASE WHEN coalesce(c.impressions, 0) > 0 THEN 100.0 * c.watched / c.impressions ELSE 0.0 END AS rate
FROM spine s LEFT JOIN counts c USING (arm)
"""

WATCH_THROUGH_ATTRIBUTION_SQL = CLASSIFIED_LINES_SQL + """
SELECT msg_offset, position, user_id, movie_id, ts, first_watch, minutes, delay_s, watched_through
FROM attributed
"""

WATCH_THROUGH_INSIGHTS_SQL = CLASSIFIED_LINES_SQL + """
SELECT count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
  count(*) / nullif(count(DISTINCT user_id), 0) AS impressions_per_user,
  avg(minutes) FILTER (WHERE watched_through) AS mean_minutes,
  median(delay_s / 3600.0) FILTER (WHERE watched_through) AS median_delay_h
FROM attributed
"""

WATCH_MINUTES_PER_PAIR_SQL = CLASSIFIED_LINES_SQL + """
SELECT user_id, movie_id, count(minute) AS watch_minutes, max(ts) AS last_ts
FROM watches GROUP BY 1, 2
"""

LATEST_RATINGS_SQL = CLASSIFIED_LINES_SQL + """
SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS rated_ts
FROM events WHERE event_type = 'rating' GROUP BY 1, 2
"""

ARM_ASSIGNMENT_SQL = CLASSIFIED_LINES_SQL + """
SELECT DISTINCT user_id,
  CASE WHEN substr(md5(user_id), 32, 1) IN ('0','2','4','6','8','a','c','e') THEN 'A' ELSE 'B' END AS arm
FROM events
"""

SAMPLED_WATCH_THROUGH_SQL = WATCH_THROUGH_BY_ARM_SQL.replace(
    "WHERE i.ts BETWEEN",
    "WHERE ('0x' || substr(md5(i.user_id), 1, 8))::BIGINT / 4294967296.0 < 0.3 AND i.ts BETWEEN",
).replace(
    "FROM events WHERE event_type = 'watch'",
    "FROM events WHERE event_type = 'watch' AND ('0x' || substr(md5(user_id), 1, 8))::BIGINT / 4294967296.0 < 0.3",
)

WEEKLY_WATCH_THROUGH_SQL = CLASSIFIED_LINES_SQL + """
, imp AS (
  SELECT *, CAST(ts AS DATE) - CAST(((isodow(ts) - 4) + 7) % 7 AS INTEGER) AS own_week FROM impressions
  WHERE ts BETWEEN TIMESTAMP '1970-01-01' AND TIMESTAMP '2100-01-01'
)
, imp2 AS (
  SELECT msg_offset, position, user_id, movie_id, ts, own_week AS week_start FROM imp
  UNION ALL
  SELECT msg_offset, position, user_id, movie_id, ts, own_week + 7 FROM imp
)
, wsum AS (
  SELECT CAST(ts AS DATE) - CAST(((isodow(ts) - 4) + 7) % 7 AS INTEGER) AS week_start, user_id, movie_id,
    min(ts) AS first_watch, count(*) AS minutes
  FROM watches WHERE ts BETWEEN TIMESTAMP '1970-01-01' AND TIMESTAMP '2100-01-01'
  GROUP BY 1, 2, 3 HAVING count(*) >= 20
)
SELECT week_start, count(*) AS impressions,
  count(*) FILTER (WHERE first_watch >= ts AND first_watch <= ts + INTERVAL 7 DAY) AS watched,
  100.0 * count(*) FILTER (WHERE first_watch >= ts AND first_watch <= ts + INTERVAL 7 DAY) / count(*) AS rate
FROM imp2 LEFT JOIN wsum USING (week_start, user_id, movie_id)
GROUP BY week_start
"""

# Silver interactions: watched pairs with the latest rating, then the
# sequential sparsity filter (users >= 2 rows, then movies >= 2 rows).
SILVER_CTE = """
, wm AS (SELECT user_id, movie_id, count(minute) AS watch_minutes, max(ts) AS last_ts FROM watches GROUP BY 1, 2)
, lr AS (SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS rated_ts
         FROM events WHERE event_type = 'rating' GROUP BY 1, 2)
, merged AS (
  SELECT wm.user_id, wm.movie_id, watch_minutes, last_ts AS "timestamp",
    least(greatest(CASE WHEN (SELECT count(*) FROM lr) > 0 THEN coalesce(lr.rating, 1)
      ELSE CASE WHEN watch_minutes <= 0 THEN 1 WHEN watch_minutes <= 20 THEN 2 WHEN watch_minutes <= 45 THEN 3
                WHEN watch_minutes <= 90 THEN 4 ELSE 5 END END, 1), 5)::INTEGER AS rating
  FROM wm LEFT JOIN lr USING (user_id, movie_id))
, u_keep AS (SELECT * FROM merged WHERE user_id IN (SELECT user_id FROM merged GROUP BY 1 HAVING count(*) >= 2))
, silver AS (SELECT * FROM u_keep WHERE movie_id IN (SELECT movie_id FROM u_keep GROUP BY 1 HAVING count(*) >= 2))
"""

_NUM = "CASE WHEN json_type(j, '$.{f}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN (j->>'$.{f}')::DOUBLE " \
       "WHEN json_type(j, '$.{f}') = 'VARCHAR' THEN TRY_CAST(j->>'$.{f}' AS DOUBLE) END"


def _num(f: str) -> str:
    x = _NUM.format(f=f)
    return f"coalesce(CASE WHEN isnan({x}) THEN NULL ELSE {x} END, 0.0) AS {f}"


MOVIES_CTE = f"""
, mdocs AS (SELECT movie_id, TRY_CAST(doc AS JSON) AS j FROM movie_docs)
, movies AS (
  SELECT movie_id,
    CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN j->>'$.title' END AS title,
    CASE WHEN json_type(j, '$.genres') = 'ARRAY' THEN coalesce(TRY_CAST(j->'$.genres' AS VARCHAR[]), [])
         WHEN json_type(j, '$.genres') = 'VARCHAR' THEN list_filter(list_transform(
           string_split(replace(replace(trim(j->>'$.genres', '[]'), '''', ''), '"', ''), ','),
           lambda g: {_strip('g')}), lambda g: g <> '')
         ELSE []::VARCHAR[] END AS genres,
    {_num('year')}, {_num('runtime')}, {_num('vote_average')}, {_num('vote_count')},
    {_num('popularity')}, {_num('revenue')}, {_num('budget')}
  FROM mdocs WHERE json_type(j) = 'OBJECT')
"""

SILVER_INTERACTIONS_SQL = CLASSIFIED_LINES_SQL + SILVER_CTE + "SELECT * FROM silver"

ALSO_WATCHED_SQL = CLASSIFIED_LINES_SQL + SILVER_CTE + """, audience AS (
  SELECT DISTINCT user_id, movie_id FROM silver), viewers AS (
  SELECT movie_id, count(*) AS n FROM audience GROUP BY movie_id), shared AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common_users
  FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL), scored AS (
  SELECT s.*, common_users / (v.n + w.n - common_users) AS similarity
  FROM shared s JOIN viewers v ON v.movie_id = s.movie_id JOIN viewers w ON w.movie_id = s.similar_id)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS INT) AS rank,
       similar_id, common_users, similarity
FROM scored QUALIFY rank <= 20
"""

MOVIE_DIMENSION_SQL = "WITH _x AS (SELECT 1)" + MOVIES_CTE + "SELECT * FROM movies"

GOLD_INTERACTIONS_SQL = CLASSIFIED_LINES_SQL + SILVER_CTE + MOVIES_CTE + """
SELECT s.user_id, s.movie_id, s.watch_minutes, s."timestamp", s.rating, m.title, m.genres, m.year, m.runtime,
  m.vote_average, m.vote_count, m.popularity
FROM silver s LEFT JOIN movies m USING (movie_id)
"""

SILVER_REPORT_SQL = CLASSIFIED_LINES_SQL + SILVER_CTE + """
, s AS (SELECT count(*) AS final_rows, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
        avg(rating) AS mean_rating FROM silver)
SELECT h.rating, h.rating_count, (SELECT count(*) FROM merged) AS initial_rows, s.final_rows,
  (SELECT count(*) FROM merged) - s.final_rows AS removed_rows,
  s.final_rows / nullif((SELECT count(*) FROM merged), 0) AS retention, s.users, s.movies,
  1 - s.final_rows / (s.users * s.movies) AS sparsity, s.mean_rating
FROM (SELECT rating, count(*) AS rating_count FROM silver GROUP BY 1) h, s
"""

DATASET_SHAPE_SQL = CLASSIFIED_LINES_SQL + SILVER_CTE + """
SELECT count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
  CASE WHEN count(*) > 0 THEN 1 - count(*) / (count(DISTINCT user_id) * count(DISTINCT movie_id)) END AS sparsity
FROM silver
"""

SPARSE_FILTER_SEQUENTIAL_SQL = CLASSIFIED_LINES_SQL + SILVER_CTE + """
, u5 AS (SELECT * FROM silver WHERE user_id IN (SELECT user_id FROM silver GROUP BY 1 HAVING count(*) >= 5))
SELECT user_id, movie_id, rating FROM u5
WHERE movie_id IN (SELECT movie_id FROM u5 GROUP BY 1 HAVING count(*) >= 3)
"""

SMART_FILTER_SQL = CLASSIFIED_LINES_SQL + SILVER_CTE + """
SELECT user_id, movie_id, rating FROM silver
WHERE user_id IN (SELECT user_id FROM silver GROUP BY 1 HAVING count(*) >= 3)
  AND movie_id IN (SELECT movie_id FROM silver GROUP BY 1 HAVING count(*) >= 3)
"""

IMPLICIT_RATINGS_SQL = CLASSIFIED_LINES_SQL + SILVER_CTE + MOVIES_CTE + """
SELECT wm.user_id, wm.movie_id, wm.watch_minutes,
  (CASE WHEN watch_minutes <= 0 THEN 1
       WHEN m.runtime > 0 THEN CASE WHEN watch_minutes / m.runtime < 0.15 THEN 1 WHEN watch_minutes / m.runtime < 0.35 THEN 2
            WHEN watch_minutes / m.runtime < 0.60 THEN 3 WHEN watch_minutes / m.runtime < 0.85 THEN 4 ELSE 5 END
       WHEN watch_minutes <= 10 THEN 2 WHEN watch_minutes <= 30 THEN 3 WHEN watch_minutes <= 60 THEN 4 ELSE 5 END)::INTEGER AS rating,
  CASE WHEN watch_minutes <= 0 THEN 'none' WHEN m.runtime > 0 THEN 'share' ELSE 'minutes' END AS method
FROM wm LEFT JOIN movies m USING (movie_id)
"""
