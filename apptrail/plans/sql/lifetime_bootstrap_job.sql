WITH f AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS x FROM session_lines),
s AS (
  SELECT x[1] AS user_id,
    CASE WHEN regexp_full_match(x[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(x[2], '%Y-%m-%d %H:%M:%S') END AS enter_ts,
    CASE WHEN regexp_full_match(x[3], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(x[3], '%Y-%m-%d %H:%M:%S') END AS exit_ts
  FROM f WHERE len(x) = 6 AND x[1] <> '' AND length(x[1]) <= 40
)
SELECT s.user_id, m.member_code, m.account, count(*) AS login_count,
  sum(CASE WHEN date_diff('second', enter_ts, exit_ts) < 1800 THEN date_diff('second', enter_ts, exit_ts) ELSE 0 END)::BIGINT AS use_time,
  m.registered_at, CAST(TIMESTAMP '2024-02-29 00:00:00' - INTERVAL 1 DAY AS DATE) AS report_date
FROM s JOIN members m ON s.user_id = m.user_id
WHERE enter_ts >= TIMESTAMP '2023-12-01 00:00:00' AND enter_ts < TIMESTAMP '2024-02-29 00:00:00' AND exit_ts >= TIMESTAMP '2023-12-01 00:00:00' AND exit_ts < TIMESTAMP '2024-02-29 00:00:00'
  AND length(s.user_id) = 36
GROUP BY s.user_id, m.member_code, m.account, m.registered_at
