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
