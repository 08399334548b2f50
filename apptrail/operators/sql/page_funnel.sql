WITH v AS (SELECT *, CASE WHEN regexp_full_match(enter_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(enter_time, '%Y-%m-%d %H:%M:%S') END AS enter_ts, CASE WHEN regexp_full_match(exit_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(exit_time, '%Y-%m-%d %H:%M:%S') END AS exit_ts FROM page_hits), d AS (
  SELECT * FROM v WHERE user_id IS NOT NULL AND user_id <> '' AND page_name IS NOT NULL
    AND enter_ts >= TIMESTAMP '2024-02-29 00:00:00' AND enter_ts < TIMESTAMP '2024-03-01 00:00:00' 
),  m AS (
  SELECT page_name AS from_page,
    lead(page_name) OVER (PARTITION BY user_id ORDER BY enter_ts, exit_time, page_name, function_name) AS to_page
  FROM d
), edges AS (SELECT from_page, to_page, count(*) AS pv FROM m WHERE to_page IS NOT NULL GROUP BY from_page, to_page)
, steps AS (SELECT * FROM (VALUES (1, 'MainActivity', 'NewsListActivity'), (2, 'NewsListActivity', 'NewsDetailActivity')) AS s(step_no, from_page, to_page)),
c AS (SELECT s.step_no, s.from_page, s.to_page, e.pv AS step_count FROM steps s JOIN edges e ON s.from_page = e.from_page AND s.to_page = e.to_page),
fv AS (SELECT count(*) AS n FROM d WHERE page_name = 'MainActivity'),
w AS (SELECT c.*, CASE WHEN step_no = 1 THEN fv.n ELSE lag(step_count) OVER (ORDER BY step_no) END AS den FROM c, fv)
SELECT CAST(step_no AS INTEGER) AS step_no, from_page, to_page, step_count,
  CASE WHEN den > 0 THEN ((200 * step_count + den) // (2 * den)) / 100.0 END AS rate
FROM w
