WITH v AS (
  SELECT *,
    CASE WHEN regexp_full_match(enter_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(enter_time, '%Y-%m-%d %H:%M:%S') END AS enter_ts,
    CASE WHEN regexp_full_match(exit_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(exit_time, '%Y-%m-%d %H:%M:%S') END AS exit_ts
  FROM page_hits
), d AS (
  SELECT user_id, page_name, date_diff('second', enter_ts, exit_ts) AS duration FROM v
  WHERE enter_ts >= TIMESTAMP '2024-02-23 00:00:00' AND enter_ts < TIMESTAMP '2024-03-01 00:00:00' AND exit_ts IS NOT NULL
)
SELECT m.user_id, c.module_name, m.user_name, m.user_type, m.member_code, m.phone,
       count(*) AS pv, sum(d.duration)::BIGINT AS seconds, DATE '2024-02-23' AS week_start, DATE '2024-02-29' AS week_end
FROM d JOIN page_catalog c ON d.page_name = c.page_name JOIN members m ON d.user_id = m.user_id
WHERE d.duration >= 0
GROUP BY m.user_id, c.module_name, m.user_name, m.user_type, m.member_code, m.phone
