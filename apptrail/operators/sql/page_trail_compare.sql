WITH v AS (SELECT *, CASE WHEN regexp_full_match(enter_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(enter_time, '%Y-%m-%d %H:%M:%S') END AS enter_ts, CASE WHEN regexp_full_match(exit_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(exit_time, '%Y-%m-%d %H:%M:%S') END AS exit_ts FROM page_hits), d AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY enter_ts, exit_time, page_name, function_name) AS pos
  FROM v WHERE user_id IS NOT NULL AND user_id <> '' AND page_name IS NOT NULL
    AND enter_ts >= TIMESTAMP '2024-02-29 00:00:00' AND enter_ts < TIMESTAMP '2024-03-01 00:00:00'
), t AS (SELECT ['MainActivity', 'NewsListActivity', 'NewsDetailActivity', 'HomeworkListActivity'] AS target),
u AS (
  SELECT user_id, list_distinct(list(page_name)) AS trail,
    list_distinct(list(page_name) FILTER (WHERE pos <= 4 AND page_name = (SELECT target FROM t)[pos])) AS aligned
  FROM d GROUP BY user_id
), s AS (
  SELECT user_id, trail, aligned, (SELECT list_distinct(target) FROM t) AS goal FROM u
)
SELECT user_id,
  list_sort(list_filter(goal, lambda x: NOT list_contains(trail, x))) AS missing,
  list_sort(list_filter(trail, lambda x: NOT list_contains(goal, x))) AS extra,
  list_sort(list_filter(trail, lambda x: list_contains(goal, x))) AS common,
  list_sort(list_concat(list_filter(goal, lambda x: NOT list_contains(trail, x)), list_filter(trail, lambda x: NOT list_contains(goal, x)))) AS either_only,
  list_sort(coalesce(aligned, [])) AS aligned,
  list_sort(list_filter(list_filter(trail, lambda x: list_contains(goal, x)), lambda x: NOT list_contains(coalesce(aligned, []), x))) AS unaligned
FROM s
