WITH v AS (
  SELECT *,
    CASE WHEN regexp_full_match(enter_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(enter_time, '%Y-%m-%d %H:%M:%S') END AS enter_ts,
    CASE WHEN regexp_full_match(exit_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(exit_time, '%Y-%m-%d %H:%M:%S') END AS exit_ts
  FROM page_hits
), s AS (
  SELECT user_id, count(*) AS pv, min(enter_ts) AS first_enter, max(exit_ts) AS last_exit FROM v
  WHERE user_id IS NOT NULL AND user_id <> '' AND exit_ts IS NOT NULL
    AND enter_ts >= TIMESTAMP '2024-02-23 00:00:00' AND enter_ts < TIMESTAMP '2024-03-01 00:00:00'
  GROUP BY user_id
)
SELECT s.user_id, m.user_name, m.member_code, s.pv, s.first_enter, s.last_exit,
       86400 * date_diff('day', CAST(s.first_enter AS DATE), CAST(s.last_exit AS DATE)) AS span_seconds
FROM s LEFT JOIN members m ON s.user_id = m.user_id
