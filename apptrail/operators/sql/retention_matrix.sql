WITH v AS (SELECT *, CASE WHEN regexp_full_match(enter_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(enter_time, '%Y-%m-%d %H:%M:%S') END AS enter_ts, CASE WHEN regexp_full_match(exit_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(exit_time, '%Y-%m-%d %H:%M:%S') END AS exit_ts FROM page_hits),
u AS (
  SELECT DISTINCT v.user_id, c.module_name, CAST(v.enter_ts AS DATE) AS day
  FROM v JOIN page_catalog c ON v.page_name = c.page_name
  WHERE v.enter_ts >= TIMESTAMP '2024-01-30 00:00:00' AND v.enter_ts < TIMESTAMP '2024-03-01 00:00:00'
), k AS (
  SELECT user_id, CAST(registered_at AS DATE) AS cohort_date FROM members
  WHERE registered_at >= TIMESTAMP '2024-01-30 00:00:00' AND registered_at < TIMESTAMP '2024-03-01 00:00:00'
), j AS (
  SELECT k.cohort_date, u.module_name, date_diff('day', k.cohort_date, u.day) AS off, u.user_id
  FROM u JOIN k ON u.user_id = k.user_id
), g AS (
  SELECT cohort_date, module_name,
    count(*) FILTER (WHERE off = 0) AS user_count, count(*) FILTER (WHERE off = 1) AS c1,
    count(*) FILTER (WHERE off = 3) AS c3, count(*) FILTER (WHERE off = 7) AS c7,
    count(*) FILTER (WHERE off = 14) AS c14, count(*) FILTER (WHERE off = 30) AS c30
  FROM j GROUP BY cohort_date, module_name
)
SELECT cohort_date, module_name, user_count,
  CASE WHEN cohort_date + 1 <= DATE '2024-02-29' AND c1 > 0 THEN c1 END AS next_day,
  CASE WHEN cohort_date + 3 <= DATE '2024-02-29' AND c3 > 0 THEN c3 END AS three_day,
  CASE WHEN cohort_date + 7 <= DATE '2024-02-29' AND c7 > 0 THEN c7 END AS seven_day,
  CASE WHEN cohort_date + 14 <= DATE '2024-02-29' AND c14 > 0 THEN c14 END AS fourteen_day,
  CASE WHEN cohort_date + 30 <= DATE '2024-02-29' AND c30 > 0 THEN c30 END AS thirty_day
FROM g WHERE user_count > 0
