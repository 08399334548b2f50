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
, clicks AS (SELECT * FROM i WHERE user_id <> '' AND item_id IS NOT NULL AND kind = 'topic'
  AND click_ts >= TIMESTAMP '2024-02-29 00:00:00' AND click_ts < TIMESTAMP '2024-03-01 00:00:00'),
ev AS (
  SELECT DISTINCT c.user_id, unnest(string_split(g.keywords, ' ')) AS tag, 1 AS level, c.click_ts AS updated_at, c.kafka_partition, c.kafka_offset
  FROM clicks c JOIN posts p ON p.post_id = c.item_id AND p.kind = 'topic' JOIN talk_groups g ON g.group_id = p.parent_id
), events AS (SELECT * FROM ev WHERE tag <> ''),
stored AS (SELECT user_id, tag, max(updated_at) AS st FROM interest_log WHERE kind = 'topic' GROUP BY user_id, tag),
state AS (
  SELECT e.user_id, e.tag, e.updated_at,
    greatest(s.st, lag(e.updated_at) OVER (PARTITION BY e.user_id, e.tag ORDER BY e.updated_at, e.kafka_partition, e.kafka_offset)) AS prev_ts
  FROM events e LEFT JOIN stored s ON e.user_id = s.user_id AND e.tag = s.tag
),
tops AS (SELECT p.post_id AS topic_id, p.created_at, g.keywords FROM posts p JOIN talk_groups g ON g.group_id = p.parent_id WHERE p.kind = 'topic'),
reads AS (SELECT DISTINCT user_id, item_id FROM item_reads WHERE kind = 'topic'),
cand AS (
SELECT DISTINCT s.user_id, t.topic_id, t.created_at AS item_time FROM state s JOIN tops t ON contains(t.keywords, s.tag)
WHERE s.prev_ts IS NULL AND t.created_at >= TIMESTAMP '2024-01-11 00:00:00' AND t.created_at <= s.updated_at
  AND NOT EXISTS (SELECT 1 FROM reads r WHERE r.user_id = s.user_id AND r.item_id = t.topic_id)
UNION
SELECT DISTINCT s.user_id, t.topic_id, t.created_at AS item_time FROM state s JOIN tops t ON contains(t.keywords, s.tag)
WHERE s.prev_ts IS NOT NULL AND t.created_at > s.prev_ts AND t.created_at <= s.updated_at
  AND NOT EXISTS (SELECT 1 FROM reads r WHERE r.user_id = s.user_id AND r.item_id = t.topic_id)
), blocked AS (
  SELECT DISTINCT item_id FROM published_log WHERE kind = 'topic' AND opt_type = 0 AND created_at >= TIMESTAMP '2024-02-29 00:00:00'
)
SELECT DISTINCT 'topic' AS kind, topic_id AS item_id, CAST(topic_id AS VARCHAR) AS audience_id, 0 AS opt_type, 0 AS recommend_type, item_time
FROM cand WHERE topic_id NOT IN (SELECT item_id FROM blocked)
UNION ALL
SELECT DISTINCT 'topic', topic_id, user_id, 1, 0, item_time FROM cand
