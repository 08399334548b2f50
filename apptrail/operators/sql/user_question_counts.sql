SELECT m.user_id, m.member_code, m.user_name, count(*) AS question_count, DATE '2024-02-29' AS report_date
FROM posts p JOIN members m ON p.creator_id = m.user_id
WHERE p.kind = 'question' AND p.created_at >= TIMESTAMP '2024-02-29 00:00:00' AND p.created_at < TIMESTAMP '2024-03-01 00:00:00'
GROUP BY m.user_id, m.member_code, m.user_name
