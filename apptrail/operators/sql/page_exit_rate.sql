WITH v AS (SELECT *, CASE WHEN regexp_full_match(enter_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(enter_time, '%Y-%m-%d %H:%M:%S') END AS enter_ts, CASE WHEN regexp_full_match(exit_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(exit_time, '%Y-%m-%d %H:%M:%S') END AS exit_ts FROM page_hits), d AS (
  SELECT * FROM v WHERE user_id IS NOT NULL AND user_id <> '' AND page_name IS NOT NULL AND exit_ts IS NOT NULL
    AND enter_ts >= TIMESTAMP '2024-02-29 00:00:00' AND enter_ts < TIMESTAMP '2024-03-01 00:00:00'
), f AS (
  SELECT page_name, exit_ts,
    lead(exit_ts) OVER (PARTITION BY user_id ORDER BY enter_ts, exit_ts, page_name, function_name) AS nx,
    lead(1) OVER (PARTITION BY user_id ORDER BY enter_ts, exit_ts, page_name, function_name) AS has_next
  FROM d
), e AS (SELECT page_name, has_next IS NULL OR date_diff('second', exit_ts, nx) > 60 AS is_exit FROM f)
SELECT page_name, count(*) AS views, count(*) FILTER (WHERE is_exit) AS exits,
  ((200 * count(*) FILTER (WHERE is_exit) + count(*)) // (2 * count(*))) / 100.0 AS exit_rate, DATE '2024-02-29' AS report_date
FROM e GROUP BY page_name HAVING count(*) FILTER (WHERE is_exit) > 0
