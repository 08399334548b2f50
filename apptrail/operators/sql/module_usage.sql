WITH v AS (
  SELECT *, CASE WHEN regexp_full_match(enter_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(enter_time, '%Y-%m-%d %H:%M:%S') END AS enter_ts
  FROM page_hits
), d AS (
  SELECT * FROM v
  WHERE page_name IS NOT NULL AND enter_ts >= TIMESTAMP '2024-02-29 00:00:00' AND enter_ts < TIMESTAMP '2024-03-01 00:00:00'
), pages AS (
  SELECT page_name, count(DISTINCT user_id) AS uv, count(*) AS pv FROM d GROUP BY page_name
), m AS (
  SELECT c.module_name, sum(p.uv) AS user_count, sum(p.pv) AS use_count
  FROM pages p LEFT JOIN page_catalog c ON p.page_name = c.page_name GROUP BY c.module_name
), du AS (
  SELECT c.module_name, count(DISTINCT d.user_id) AS distinct_users
  FROM d LEFT JOIN page_catalog c ON d.page_name = c.page_name GROUP BY c.module_name
)
SELECT m.module_name, m.user_count, m.use_count, du.distinct_users, DATE '2024-02-29' AS report_date
FROM m JOIN du ON m.module_name IS NOT DISTINCT FROM du.module_name
