WITH r AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, value FROM message_feed WHERE topic = 'login'
), l AS (
  SELECT string_split(line, ',') AS x FROM (SELECT unnest(string_split(value, chr(10))) AS line FROM r)
)
SELECT regexp_replace(x[1], '^\s+|\s+$', '', 'g') AS user_id,
  CASE WHEN regexp_full_match(x[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(x[2], '%Y-%m-%d %H:%M:%S') END AS login_time,
  x[3] AS device, x[4] AS screen, x[5] AS network, x[6] AS province, x[7] AS city, x[8] AS area, x[9] AS street,
  TRY_CAST(x[10] AS DOUBLE) AS lng, TRY_CAST(x[11] AS DOUBLE) AS lat
FROM l
WHERE len(x) = 11 AND x[5] <> '' AND x[7] NOT IN ('', 'null', chr(65533) || chr(65533), chr(65533) || chr(65533) || 'e')
