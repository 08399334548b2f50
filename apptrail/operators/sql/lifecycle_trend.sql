WITH w AS (
  SELECT CAST(DATE '2023-12-01' + CAST(7 * i AS INTEGER) AS DATE) AS d FROM generate_series(1, 13) AS g(i)
), l AS (
  SELECT DISTINCT user_id, CAST(login_time AS DATE) AS day FROM login_events WHERE user_id IS NOT NULL
), u AS (
  SELECT d, user_id,
    count(*) FILTER (WHERE day >= d - 14) = 14 AS cont,
    count(DISTINCT (day - (d - 84)) // 7) = 12 AS loyal,
    bool_or(day >= d - 7) AND NOT bool_or(day >= d - 14 AND day < d - 7) AS ret,
    bool_or(day >= d - 21 AND day < d - 14) AND NOT bool_or(day >= d - 14) AS lost
  FROM w JOIN l ON day < d AND day >= d - 84 GROUP BY d, user_id
)
SELECT d - 7 AS week_start, d - 1 AS report_date, province, city, area,
  count(*) FILTER (WHERE cont) AS continuous_count, count(*) FILTER (WHERE loyal) AS loyal_count,
  count(*) FILTER (WHERE ret) AS returning_count, count(*) FILTER (WHERE lost) AS lost_count
FROM u JOIN members m ON u.user_id = m.user_id
WHERE area <> '' GROUP BY d, province, city, area
HAVING bool_or(cont OR loyal OR ret OR lost)
