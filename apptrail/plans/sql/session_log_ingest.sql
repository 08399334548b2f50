WITH f AS (SELECT log_date, string_split(regexp_replace(line, ',+$', ''), ',') AS x FROM session_lines)
SELECT log_date, x[1] AS user_id,
  CASE WHEN regexp_full_match(x[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(x[2], '%Y-%m-%d %H:%M:%S') END AS enter_ts,
  CASE WHEN regexp_full_match(x[3], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(x[3], '%Y-%m-%d %H:%M:%S') END AS exit_ts,
  x[4] AS device, x[5] AS network, x[6] AS app_version
FROM f WHERE len(x) = 6 AND x[1] <> '' AND length(x[1]) <= 40
