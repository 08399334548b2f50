WITH v AS (SELECT *, CASE WHEN regexp_full_match(enter_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(enter_time, '%Y-%m-%d %H:%M:%S') END AS enter_ts, CASE WHEN regexp_full_match(exit_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(exit_time, '%Y-%m-%d %H:%M:%S') END AS exit_ts FROM page_hits), d AS (
  SELECT * FROM v WHERE user_id IS NOT NULL AND user_id <> '' AND page_name IS NOT NULL
    AND enter_ts >= TIMESTAMP '2024-02-29 00:00:00' AND enter_ts < TIMESTAMP '2024-03-01 00:00:00' AND platform = 'android'
),  m AS (
  SELECT page_name AS from_page,
    lead(page_name) OVER (PARTITION BY user_id ORDER BY enter_ts, exit_time, page_name, function_name) AS to_page
  FROM d
), edges AS (SELECT from_page, to_page, count(*) AS pv FROM m WHERE to_page IS NOT NULL GROUP BY from_page, to_page)
, ranked AS (SELECT pv, row_number() OVER (ORDER BY pv DESC) AS r FROM edges),
mm AS (SELECT coalesce(max(pv) FILTER (WHERE r = 2), max(pv)) AS m FROM ranked),
inflow AS (SELECT to_page AS page, sum(pv) AS inflow FROM edges GROUP BY to_page),
rated AS (
  SELECT e.from_page, e.to_page, e.pv,
    ((200 * e.pv + mm.m) // (2 * mm.m)) / 100.0 AS start_rate,
    ((200 * e.pv + i.inflow) // (2 * i.inflow)) / 100.0 AS last_rate
  FROM edges e JOIN inflow i ON e.from_page = i.page, mm
)
SELECT * FROM rated WHERE start_rate <= 1 AND last_rate <= 1 AND from_page <> to_page
