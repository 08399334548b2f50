WITH l AS (SELECT DISTINCT link_kind, from_id, to_id FROM school_links),
p AS (
  SELECT user_id, user_type, province, city, area FROM members
  WHERE area IS NOT NULL AND area <> '' AND user_type IN (0, 1, 2, 3)
), r AS (
  SELECT p.user_id, st.to_id AS type_id FROM p
  JOIN l ps ON ps.link_kind = 'parent_student' AND ps.from_id = p.user_id
  JOIN l ss ON ss.link_kind = 'student_school' AND ss.from_id = ps.to_id
  JOIN l st ON st.link_kind = 'school_type' AND st.from_id = ss.to_id
  WHERE p.user_type IN (1, 3)
  UNION
  SELECT p.user_id, st.to_id FROM p
  JOIN l ts ON ts.link_kind = 'teacher_school' AND ts.from_id = p.user_id
  JOIN l st ON st.link_kind = 'school_type' AND st.from_id = ts.to_id
  WHERE p.user_type IN (2, 3)
  UNION
  SELECT user_id, '0' FROM p WHERE user_type = 0
), g AS (SELECT user_id, list_sort(list_distinct(list(type_id))) AS school_types FROM r GROUP BY user_id)
SELECT p.user_id, p.user_type, p.province, p.city, p.area, g.school_types[1] AS school_type, g.school_types
FROM p JOIN g ON p.user_id = g.user_id
