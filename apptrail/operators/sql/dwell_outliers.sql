WITH v AS (
  SELECT *,
    CASE WHEN regexp_full_match(enter_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(enter_time, '%Y-%m-%d %H:%M:%S') END AS enter_ts,
    CASE WHEN regexp_full_match(exit_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(exit_time, '%Y-%m-%d %H:%M:%S') END AS exit_ts
  FROM page_hits
)
SELECT user_id, page_name, platform, log_date, enter_ts, exit_ts, date_diff('second', enter_ts, exit_ts) AS dwell_seconds
FROM v WHERE enter_ts IS NOT NULL AND exit_ts IS NOT NULL AND date_diff('second', enter_ts, exit_ts) >= 86400
