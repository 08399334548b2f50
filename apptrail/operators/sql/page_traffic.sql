WITH v AS (
  SELECT *, CASE WHEN regexp_full_match(enter_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(enter_time, '%Y-%m-%d %H:%M:%S') END AS enter_ts
  FROM page_hits
)
SELECT page_name, count(DISTINCT user_id) AS uv, count(*) AS pv, DATE '2024-02-29' AS report_date
FROM v
WHERE page_name IS NOT NULL AND enter_ts >= TIMESTAMP '2024-02-29 00:00:00' AND enter_ts < TIMESTAMP '2024-03-01 00:00:00'
GROUP BY page_name
