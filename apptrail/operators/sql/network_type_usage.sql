SELECT network, count(DISTINCT user_id) AS user_count, count(user_id) AS login_count, DATE '2024-02-29' AS report_date
FROM login_events
WHERE login_time >= TIMESTAMP '2024-02-29 00:00:00' AND login_time < TIMESTAMP '2024-03-01 00:00:00'
GROUP BY network
