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
