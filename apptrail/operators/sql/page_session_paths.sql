WITH v AS (
  SELECT user_id, page_name, exit_time, CASE WHEN regexp_full_match(enter_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN try_strptime(enter_time, '%Y-%m-%d %H:%M:%S') END AS enter_ts
  FROM page_hits WHERE user_id <> '' AND page_name IS NOT NULL
), o AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY enter_ts, exit_time NULLS FIRST, page_name) AS n
  FROM v WHERE enter_ts >= TIMESTAMP '2023-12-01 00:00:00' AND enter_ts < TIMESTAMP '2024-03-01 00:00:00'
), b AS (
  SELECT *, coalesce(epoch(enter_ts) - epoch(lag(enter_ts) OVER (PARTITION BY user_id ORDER BY n)) > 1800, true) AS begins FROM o
), s AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY user_id ORDER BY n) AS session FROM b
)
SELECT user_id, min(enter_ts) OVER w AS session_start, n - min(n) OVER w + 1 AS step_no, page_name, enter_ts
FROM s WINDOW w AS (PARTITION BY user_id, session)
