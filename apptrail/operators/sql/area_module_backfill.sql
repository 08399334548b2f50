WITH v AS (
  SELECT *,
    CASE WHEN regexp_full_match(enter_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(enter_time, '%Y-%m-%d %H:%M:%S') END AS enter_ts,
    CASE WHEN regexp_full_match(exit_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(exit_time, '%Y-%m-%d %H:%M:%S') END AS exit_ts
  FROM page_hits
), d AS (
  SELECT user_id, page_name, CAST(enter_ts AS DATE) AS day, date_diff('second', enter_ts, exit_ts) AS duration FROM v
  WHERE enter_ts >= TIMESTAMP '2024-02-01 00:00:00' AND enter_ts < TIMESTAMP '2024-03-01 00:00:00'
    AND CAST(exit_ts AS DATE) = CAST(enter_ts AS DATE)
), g AS (
  SELECT d.day, d.user_id, sum(CASE WHEN d.duration < 1800 THEN d.duration ELSE 0 END) AS seconds
  FROM d JOIN page_catalog c ON d.page_name = c.page_name
  WHERE c.module_name = 'homework'
  GROUP BY d.day, d.user_id
)
SELECT g.day AS report_date, m.province, m.city, m.area, m.user_type, 'homework' AS module_name,
       count(*) AS user_count, sum(g.seconds)::BIGINT AS seconds
FROM g JOIN members m ON g.user_id = m.user_id
GROUP BY g.day, m.province, m.city, m.area, m.user_type
