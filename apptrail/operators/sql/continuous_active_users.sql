WITH l AS (
  SELECT DISTINCT user_id, CAST(login_time AS DATE) AS d FROM login_events
  WHERE user_id IS NOT NULL AND login_time >= CAST(DATE '2024-03-01' - INTERVAL 14 DAY AS TIMESTAMP)
    AND login_time < TIMESTAMP '2024-03-01 00:00:00'
), q AS (
  SELECT user_id FROM l GROUP BY user_id HAVING count(*) = 14
)
SELECT m.province, m.city, m.area, count(*) AS user_count
FROM q JOIN members m ON q.user_id = m.user_id
WHERE m.area IS NOT NULL AND m.area <> ''
GROUP BY m.province, m.city, m.area
