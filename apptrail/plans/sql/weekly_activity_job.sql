SELECT 'user_module_weekly' AS report, DATE '2024-02-29' AS week_end, (SELECT count(*) FROM (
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
) AS t) AS row_count
UNION ALL
SELECT 'weekly_login_days' AS report, DATE '2024-02-29' AS week_end, (SELECT count(*) FROM (
SELECT m.user_id, m.user_name, m.user_type, m.member_code, count(DISTINCT CAST(l.login_time AS DATE)) AS login_days,
       DATE '2024-02-23' AS week_start, DATE '2024-02-29' AS week_end
FROM login_events l JOIN members m ON l.user_id = m.user_id
WHERE l.login_time >= TIMESTAMP '2024-02-23 00:00:00' AND l.login_time < TIMESTAMP '2024-03-01 00:00:00'
GROUP BY m.user_id, m.user_name, m.user_type, m.member_code
) AS t) AS row_count
UNION ALL
SELECT 'lifecycle_report' AS report, DATE '2024-02-29' AS week_end, (SELECT count(*) FROM (
WITH l AS (
  SELECT DISTINCT user_id, CAST(login_time AS DATE) AS d FROM login_events
  WHERE user_id IS NOT NULL AND login_time >= TIMESTAMP '2023-12-08 00:00:00' AND login_time < TIMESTAMP '2024-03-01 00:00:00'
), u AS (
  SELECT user_id,
    count(*) FILTER (WHERE d >= DATE '2024-02-16') = 14 AS cont,
    count(DISTINCT date_diff('day', DATE '2023-12-08', d) // 7) = 12 AS loyal,
    bool_or(d >= DATE '2024-02-23') AND NOT bool_or(d >= DATE '2024-02-16' AND d < DATE '2024-02-23') AS ret,
    bool_or(d >= DATE '2024-02-09' AND d < DATE '2024-02-16') AND NOT bool_or(d >= DATE '2024-02-16') AS lost
  FROM l GROUP BY user_id
), g AS (
  SELECT m.province, m.city, m.area,
    count(*) FILTER (WHERE cont) AS continuous_count, count(*) FILTER (WHERE loyal) AS loyal_count,
    count(*) FILTER (WHERE ret) AS returning_count, count(*) FILTER (WHERE lost) AS lost_count
  FROM u JOIN members m ON u.user_id = m.user_id
  WHERE m.area IS NOT NULL AND m.area <> ''
  GROUP BY m.province, m.city, m.area
)
SELECT *, DATE '2024-02-29' AS report_date FROM g
WHERE continuous_count > 0 OR loyal_count > 0 OR returning_count > 0 OR lost_count > 0
) AS t) AS row_count
