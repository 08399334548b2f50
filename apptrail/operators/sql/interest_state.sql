WITH r AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, string_split(value, '","') AS x
  FROM message_feed WHERE topic = 'access'
), k AS (
  SELECT *, CASE
    WHEN len(x) = 16 AND contains(x[5], '/v1/getAdv') THEN 'article'
    WHEN len(x) = 16 AND contains(x[5], '/api/v1/getAllOtherAnswerInfo') THEN 'question'
    WHEN len(x) = 15 AND contains(x[5], '/api/v2/topics/my/') THEN 'topic' END AS kind
  FROM r
), i AS (
  SELECT kind, x[8] AS user_id,
    TRY_CAST(CASE WHEN kind = 'topic' THEN substr(x[5], 19) ELSE left(x[16], length(x[16]) - 1) END AS BIGINT) AS item_id,
    CASE WHEN regexp_full_match(x[7], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(x[7], '%Y-%m-%d %H:%M:%S') END AS click_ts,
    kafka_partition, kafka_offset
  FROM k WHERE kind IS NOT NULL
)
, clicks AS (SELECT * FROM i WHERE user_id <> '' AND item_id IS NOT NULL AND kind = 'article'
  AND click_ts >= TIMESTAMP '2024-02-29 00:00:00' AND click_ts < TIMESTAMP '2024-03-01 00:00:00'),
ev AS (
  SELECT DISTINCT c.user_id, unnest(string_split(p.tags, ';')) AS tag, 1 AS level, c.click_ts AS updated_at, c.kafka_partition, c.kafka_offset
  FROM clicks c JOIN posts p ON p.post_id = c.item_id AND p.kind = 'article'
  WHERE p.created_at >= TIMESTAMP '2024-01-11 00:00:00' AND p.created_at <= c.click_ts
), events AS (SELECT * FROM ev WHERE tag <> ''),
stored AS (SELECT user_id, tag, max(updated_at) AS st FROM interest_log WHERE kind = 'article' GROUP BY user_id, tag),
state AS (
  SELECT e.user_id, e.tag, e.updated_at, e.kafka_partition, e.kafka_offset,
    greatest(s.st, lag(e.updated_at) OVER (PARTITION BY e.user_id, e.tag ORDER BY e.updated_at, e.kafka_partition, e.kafka_offset)) AS prev_ts
  FROM events e LEFT JOIN stored s ON e.user_id = s.user_id AND e.tag = s.tag
), st AS (SELECT user_id, tag, updated_at, kafka_partition, kafka_offset, CASE WHEN prev_ts IS NULL THEN 'cold' ELSE 'warm' END AS state, prev_ts FROM state)
SELECT * FROM st
