WITH v AS (SELECT *, CASE WHEN regexp_full_match(enter_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(enter_time, '%Y-%m-%d %H:%M:%S') END AS enter_ts FROM page_hits),
u AS (
  SELECT DISTINCT v.user_id, c.module_name, CAST(v.enter_ts AS DATE) AS day
  FROM v JOIN page_catalog c ON v.page_name = c.page_name
  WHERE v.enter_ts >= TIMESTAMP '2024-01-29 00:00:00' AND v.enter_ts < TIMESTAMP '2024-03-01 00:00:00'
), k AS (SELECT user_id, CAST(registered_at AS DATE) AS cohort_date FROM members WHERE registered_at IS NOT NULL),
o AS (SELECT unnest([0, 1, 3, 7, 14, 30]) AS n),
cells AS (
  SELECT k.cohort_date, u.module_name, CAST(o.n AS INTEGER) AS offset_days, count(DISTINCT u.user_id) AS user_count
  FROM o JOIN k ON k.cohort_date = CAST(DATE '2024-02-29' - INTERVAL (o.n) DAY AS DATE)
  JOIN u ON u.user_id = k.user_id AND u.day = DATE '2024-02-29'
  GROUP BY k.cohort_date, u.module_name, o.n
), day0 AS (
  SELECT k.cohort_date, u.module_name FROM k JOIN u ON u.user_id = k.user_id AND u.day = k.cohort_date
  GROUP BY k.cohort_date, u.module_name
)
SELECT c.* FROM cells c
WHERE c.offset_days = 0 OR EXISTS (SELECT 1 FROM day0 d WHERE d.cohort_date = c.cohort_date AND d.module_name = c.module_name)
