WITH v AS (
  SELECT *,
    CASE WHEN regexp_full_match(enter_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(enter_time, '%Y-%m-%d %H:%M:%S') END AS enter_ts,
    CASE WHEN regexp_full_match(exit_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(exit_time, '%Y-%m-%d %H:%M:%S') END AS exit_ts
  FROM page_hits
), d AS (
  SELECT user_id, page_name, date_diff('second', enter_ts, exit_ts) AS duration FROM v
  WHERE enter_ts >= TIMESTAMP '2024-02-29 00:00:00' AND enter_ts < TIMESTAMP '2024-03-01 00:00:00'
    AND exit_ts >= TIMESTAMP '2024-02-29 00:00:00' AND exit_ts < TIMESTAMP '2024-03-01 00:00:00'
), g AS (
  SELECT d.user_id, c.module_name, sum(CASE WHEN d.duration < 1800 THEN d.duration ELSE 0 END) AS seconds
  FROM d JOIN page_catalog c ON d.page_name = c.page_name
  GROUP BY d.user_id, c.module_name
)
SELECT m.province, m.city, m.area, m.user_type, g.module_name, count(*) AS user_count, sum(g.seconds)::BIGINT AS seconds,
       DATE '2024-02-29' AS report_date
FROM g JOIN members m ON g.user_id = m.user_id
WHERE g.seconds >= 0
GROUP BY m.province, m.city, m.area, m.user_type, g.module_name
