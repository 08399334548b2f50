WITH l AS (
  SELECT user_id,
         CASE WHEN strpos(device, ' ') = 0 THEN device ELSE split_part(device, ' ', 1) END AS os_type,
         CASE WHEN strpos(device, ' ') = 0 THEN device ELSE string_split(device, ' ')[-1] END AS app_version
  FROM login_events
  WHERE login_time >= TIMESTAMP '2024-02-29 00:00:00' AND login_time < TIMESTAMP '2024-03-01 00:00:00'
)
SELECT os_type, app_version, count(DISTINCT user_id) AS user_count, count(user_id) AS login_count, DATE '2024-02-29' AS report_date
FROM l GROUP BY os_type, app_version
