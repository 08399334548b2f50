WITH q AS (
  SELECT count(*) FILTER (WHERE kind = 'question') AS question_count,
         count(*) FILTER (WHERE kind = 'answer' AND content IS NOT NULL) AS answer_count
  FROM posts WHERE created_at >= TIMESTAMP '2024-02-29 00:00:00' AND created_at < TIMESTAMP '2024-03-01 00:00:00'
)
SELECT DATE '2024-02-29' AS report_date, question_count, answer_count FROM q WHERE question_count > 0 AND answer_count > 0
