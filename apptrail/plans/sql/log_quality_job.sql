WITH h AS (
  SELECT 'page_hits' AS source, log_date, user_id, user_id <> '' AND user_id IS NOT NULL AND page_name IS NOT NULL AS kept,
    CASE WHEN regexp_full_match(enter_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(enter_time, '%Y-%m-%d %H:%M:%S') END AS enter_ts,
    CASE WHEN regexp_full_match(exit_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(exit_time, '%Y-%m-%d %H:%M:%S') END AS exit_ts,
    row_number() OVER (PARTITION BY user_id, page_name, function_name, enter_time, exit_time, platform, log_date) > 1 AS again
  FROM page_hits
), f AS (
  SELECT log_date, string_split(regexp_replace(line, ',+$', ''), ',') AS x, row_number() OVER (PARTITION BY log_date, line) > 1 AS again FROM session_lines
), s AS (
  SELECT 'session_lines', log_date, x[1], len(x) = 6 AND x[1] <> '' AND length(x[1]) <= 40,
    CASE WHEN regexp_full_match(x[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(x[2], '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(x[3], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(x[3], '%Y-%m-%d %H:%M:%S') END, again
  FROM f
), a AS (SELECT * FROM h UNION ALL SELECT * FROM s),
d AS (
  SELECT source, CAST(day AS DATE) AS report_date
  FROM (VALUES ('page_hits'), ('session_lines')) v(source), generate_series(DATE '2023-12-01', DATE '2024-02-29', INTERVAL 1 DAY) g(day)
)
SELECT source, report_date,
  (SELECT count(*) FROM a WHERE a.source = d.source AND log_date = report_date) AS row_count,
  (SELECT count(*) FROM a WHERE a.source = d.source AND log_date = report_date AND NOT kept) AS rejected,
  (SELECT count(DISTINCT user_id) FROM a WHERE a.source = d.source AND log_date = report_date AND kept) AS users,
  (SELECT count(*) FROM a WHERE a.source = d.source AND log_date = report_date AND kept AND again) AS repeated,
  (SELECT count(*) FROM a WHERE a.source = d.source AND log_date = report_date AND kept AND (enter_ts IS NULL OR exit_ts IS NULL)) AS bad_time,
  (SELECT count(*) FROM a WHERE a.source = d.source AND log_date = report_date AND kept AND exit_ts < enter_ts) AS negative,
  (SELECT count(*) FROM a WHERE a.source = d.source AND CAST(enter_ts AS DATE) = report_date AND kept AND log_date > report_date) AS missed
FROM d
