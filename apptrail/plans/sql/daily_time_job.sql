SELECT 'qa_daily_volume' AS report, DATE '2024-02-29' AS report_date, (SELECT count(*) FROM (
WITH q AS (
  SELECT count(*) FILTER (WHERE kind = 'question') AS question_count,
         count(*) FILTER (WHERE kind = 'answer' AND content IS NOT NULL) AS answer_count
  FROM posts WHERE created_at >= TIMESTAMP '2024-02-29 00:00:00' AND created_at < TIMESTAMP '2024-03-01 00:00:00'
)
SELECT DATE '2024-02-29' AS report_date, question_count, answer_count FROM q WHERE question_count > 0 AND answer_count > 0
) AS t) AS row_count
UNION ALL
SELECT 'lifetime', DATE '2024-02-29', (SELECT count(*) FROM (
WITH f AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS x FROM session_lines),
s AS (
  SELECT x[1] AS user_id,
    CASE WHEN regexp_full_match(x[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(x[2], '%Y-%m-%d %H:%M:%S') END AS enter_ts,
    CASE WHEN regexp_full_match(x[3], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(x[3], '%Y-%m-%d %H:%M:%S') END AS exit_ts
  FROM f WHERE len(x) = 6 AND x[1] <> '' AND length(x[1]) <= 40
), h AS (
SELECT s.user_id, m.member_code, m.account, count(*) AS login_count,
  sum(CASE WHEN date_diff('second', enter_ts, exit_ts) < 1800 THEN date_diff('second', enter_ts, exit_ts) ELSE 0 END)::BIGINT AS use_time,
  m.registered_at, CAST(TIMESTAMP '2024-02-29 00:00:00' - INTERVAL 1 DAY AS DATE) AS report_date
FROM s JOIN members m ON s.user_id = m.user_id
WHERE enter_ts >= TIMESTAMP '2023-12-01 00:00:00' AND enter_ts < TIMESTAMP '2024-02-29 00:00:00' AND exit_ts >= TIMESTAMP '2023-12-01 00:00:00' AND exit_ts < TIMESTAMP '2024-02-29 00:00:00'
  AND length(s.user_id) = 36
GROUP BY s.user_id, m.member_code, m.account, m.registered_at
), n AS (
SELECT s.user_id, m.member_code, m.account, count(*) AS login_count,
  sum(CASE WHEN date_diff('second', enter_ts, exit_ts) < 3600 THEN date_diff('second', enter_ts, exit_ts) ELSE 0 END)::BIGINT AS use_time,
  m.registered_at, CAST(TIMESTAMP '2024-03-01 00:00:00' - INTERVAL 1 DAY AS DATE) AS report_date
FROM s JOIN members m ON s.user_id = m.user_id
WHERE enter_ts >= TIMESTAMP '2024-02-29 00:00:00' AND enter_ts < TIMESTAMP '2024-03-01 00:00:00' AND exit_ts >= TIMESTAMP '2024-02-29 00:00:00' AND exit_ts < TIMESTAMP '2024-03-01 00:00:00'
  AND length(s.user_id) = 36
GROUP BY s.user_id, m.member_code, m.account, m.registered_at
)
SELECT coalesce(h.user_id, n.user_id) AS user_id, CASE WHEN h.user_id IS NULL THEN n.member_code ELSE h.member_code END AS member_code,
  CASE WHEN h.user_id IS NULL THEN n.account ELSE h.account END AS account,
  CASE WHEN h.user_id IS NULL THEN n.login_count WHEN n.user_id IS NULL THEN h.login_count ELSE h.login_count + n.login_count END AS login_count,
  CASE WHEN h.user_id IS NULL THEN n.use_time WHEN n.user_id IS NULL THEN h.use_time ELSE h.use_time + n.use_time END AS use_time,
  CASE WHEN h.user_id IS NULL THEN n.registered_at ELSE h.registered_at END AS registered_at,
  CASE WHEN n.user_id IS NULL THEN h.report_date ELSE DATE '2024-02-29' END AS report_date
FROM h FULL OUTER JOIN n ON h.user_id = n.user_id
) AS t WHERE report_date = DATE '2024-02-29')
UNION ALL
SELECT 'stay_time_histogram', DATE '2024-02-29', (SELECT count(*) FROM (
WITH f AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS x FROM session_lines
), s AS (
  SELECT x[1] AS user_id,
    CASE WHEN regexp_full_match(x[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(x[2], '%Y-%m-%d %H:%M:%S') END AS enter_ts,
    CASE WHEN regexp_full_match(x[3], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(x[3], '%Y-%m-%d %H:%M:%S') END AS exit_ts
  FROM f WHERE len(x) = 6 AND x[1] <> '' AND length(x[1]) <= 40
), t AS (
  SELECT user_id, sum(CASE WHEN date_diff('second', enter_ts, exit_ts) < 1200 THEN date_diff('second', enter_ts, exit_ts) ELSE 0 END) AS total
  FROM s
  WHERE enter_ts >= TIMESTAMP '2024-02-29 00:00:00' AND enter_ts < TIMESTAMP '2024-03-01 00:00:00'
    AND exit_ts >= TIMESTAMP '2024-02-29 00:00:00' AND exit_ts < TIMESTAMP '2024-03-01 00:00:00'
  GROUP BY user_id
), e AS (
  SELECT * FROM (VALUES (1, 0, 3), (2, 3, 10), (3, 10, 30), (4, 30, 90), (5, 90, 180), (6, 180, 600), (7, 600, 1800), (8, 1800, NULL))
    AS e(bucket_no, lower_seconds, upper_seconds)
)
SELECT e.bucket_no, e.lower_seconds::BIGINT AS lower_seconds, e.upper_seconds::BIGINT AS upper_seconds, count(*) AS user_count,
       DATE '2024-02-29' AS report_date
FROM t JOIN e ON t.total >= e.lower_seconds AND (e.upper_seconds IS NULL OR t.total < e.upper_seconds)
GROUP BY e.bucket_no, e.lower_seconds, e.upper_seconds
) AS t)
