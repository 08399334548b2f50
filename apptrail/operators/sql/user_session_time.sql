WITH f AS (
  SELECT log_date, string_split(regexp_replace(line, ',+$', ''), ',') AS x FROM session_lines
), s AS (
  SELECT x[1] AS user_id,
    CASE WHEN regexp_full_match(x[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(x[2], '%Y-%m-%d %H:%M:%S') END AS enter_ts,
    CASE WHEN regexp_full_match(x[3], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(x[3], '%Y-%m-%d %H:%M:%S') END AS exit_ts
  FROM f WHERE len(x) = 6 AND x[1] <> '' AND length(x[1]) <= 40
)
SELECT user_id, count(*) AS session_count,
       sum(CASE WHEN date_diff('second', enter_ts, exit_ts) < 1800 THEN date_diff('second', enter_ts, exit_ts) ELSE 0 END)::BIGINT AS seconds
FROM s
WHERE enter_ts >= TIMESTAMP '2024-02-29 00:00:00' AND enter_ts < TIMESTAMP '2024-03-01 00:00:00'
  AND exit_ts >= TIMESTAMP '2024-02-29 00:00:00' AND exit_ts < TIMESTAMP '2024-03-01 00:00:00'
GROUP BY user_id
