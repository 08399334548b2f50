WITH v AS (SELECT *, CASE WHEN regexp_full_match(enter_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(enter_time, '%Y-%m-%d %H:%M:%S') END AS enter_ts, CASE WHEN regexp_full_match(exit_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(exit_time, '%Y-%m-%d %H:%M:%S') END AS exit_ts FROM page_hits), o AS (SELECT unnest([1, 3, 7, 14, 30]) AS n)
SELECT CAST(o.n AS INTEGER) AS offset_days, CAST(DATE '2024-02-29' - INTERVAL (o.n) DAY AS DATE) AS cohort_date,
       c.module_name, count(DISTINCT v.user_id) AS user_count
FROM v JOIN page_catalog c ON v.page_name = c.page_name JOIN members m ON v.user_id = m.user_id
JOIN o ON CAST(m.registered_at AS DATE) = CAST(DATE '2024-02-29' - INTERVAL (o.n) DAY AS DATE)
WHERE v.enter_ts >= TIMESTAMP '2024-02-29 00:00:00' AND v.enter_ts < TIMESTAMP '2024-03-01 00:00:00'
GROUP BY o.n, c.module_name
