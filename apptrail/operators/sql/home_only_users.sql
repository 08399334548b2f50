WITH v AS (SELECT *, CASE WHEN regexp_full_match(enter_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(enter_time, '%Y-%m-%d %H:%M:%S') END AS enter_ts, CASE WHEN regexp_full_match(exit_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(exit_time, '%Y-%m-%d %H:%M:%S') END AS exit_ts FROM page_hits)
SELECT user_id, count(*) AS views FROM v
WHERE user_id IS NOT NULL AND user_id <> '' AND page_name IS NOT NULL
  AND enter_ts >= TIMESTAMP '2024-02-29 00:00:00' AND enter_ts < TIMESTAMP '2024-03-01 00:00:00'
GROUP BY user_id
HAVING bool_and(page_name IN ('MainActivity', 'HomeFragment', 'IndexFragment', 'TabHostActivity',
                              'HomeViewController', 'MainTabBarController', 'IndexViewController'))
