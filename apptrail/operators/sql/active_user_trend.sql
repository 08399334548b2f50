WITH d AS (
  SELECT CAST(DATE '2023-12-01' + CAST(i AS INTEGER) AS DATE) AS x FROM generate_series(0, 90) AS g(i)
), l AS (
  SELECT DISTINCT l.user_id, m.user_type, CAST(login_time AS DATE) AS day FROM login_events l JOIN members m ON l.user_id = m.user_id
)
SELECT x AS report_date, user_type,
  count(DISTINCT user_id) FILTER (WHERE day = x) AS daily_users,
  count(DISTINCT user_id) FILTER (WHERE day > x - 7) AS weekly_users,
  count(DISTINCT user_id) AS monthly_users
FROM d JOIN l ON day > x - 30 AND day <= x GROUP BY x, user_type
