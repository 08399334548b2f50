WITH v AS (SELECT *, CASE WHEN regexp_full_match(enter_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(enter_time, '%Y-%m-%d %H:%M:%S') END AS enter_ts, CASE WHEN regexp_full_match(exit_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(exit_time, '%Y-%m-%d %H:%M:%S') END AS exit_ts FROM page_hits)
SELECT CAST(enter_ts AS DATE) AS report_date, page_name, count(DISTINCT user_id) AS uv, count(*) AS pv
FROM v WHERE page_name IS NOT NULL AND enter_ts >= TIMESTAMP '2023-12-01 00:00:00' AND enter_ts < TIMESTAMP '2024-03-01 00:00:00'
GROUP BY CAST(enter_ts AS DATE), page_name
