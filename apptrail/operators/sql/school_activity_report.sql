WITH a AS (
  SELECT DISTINCT user_id FROM login_events WHERE login_time >= DATE '2024-02-23' AND login_time < DATE '2024-03-01'
), t AS (
  SELECT to_id AS s, count(DISTINCT from_id) AS n, count(DISTINCT a.user_id) AS active
  FROM school_links LEFT JOIN a ON user_id = from_id WHERE link_kind = 'teacher_school' GROUP BY to_id
), p AS (
  SELECT k.to_id AS s, count(DISTINCT l.from_id) AS n, count(DISTINCT a.user_id) AS active
  FROM school_links l JOIN school_links k ON l.to_id = k.from_id AND l.link_kind = 'parent_student' AND k.link_kind = 'student_school'
  LEFT JOIN a ON a.user_id = l.from_id GROUP BY k.to_id
), s AS (
  SELECT to_id AS s FROM school_links WHERE link_kind IN ('teacher_school', 'student_school')
  UNION SELECT from_id FROM school_links WHERE link_kind = 'school_type'
)
SELECT s.s AS school_id, coalesce(t.n, 0) AS teacher_count, coalesce(t.active, 0) AS active_teachers,
  coalesce(p.n, 0) AS parent_count, coalesce(p.active, 0) AS active_parents, DATE '2024-02-29' AS report_date
FROM s LEFT JOIN t ON t.s = s.s LEFT JOIN p ON p.s = s.s
