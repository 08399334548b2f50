SELECT m.user_id, m.user_name, m.user_type, m.member_code, count(DISTINCT CAST(l.login_time AS DATE)) AS login_days,
       DATE '2024-02-23' AS week_start, DATE '2024-02-29' AS week_end
FROM login_events l JOIN members m ON l.user_id = m.user_id
WHERE l.login_time >= TIMESTAMP '2024-02-23 00:00:00' AND l.login_time < TIMESTAMP '2024-03-01 00:00:00'
GROUP BY m.user_id, m.user_name, m.user_type, m.member_code
