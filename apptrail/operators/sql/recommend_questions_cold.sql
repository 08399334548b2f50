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
, views AS (SELECT user_id, click_ts AS view_ts, kafka_partition, kafka_offset FROM i
  WHERE user_id <> '' AND item_id IS NOT NULL AND kind = 'question'
    AND click_ts >= TIMESTAMP '2024-02-29 00:00:00' AND click_ts < TIMESTAMP '2024-03-01 00:00:00'),
stored AS (SELECT user_id, max(updated_at) AS st FROM interest_log WHERE kind = 'question' AND tag = 'qa' GROUP BY user_id),
visits AS (
  SELECT v.user_id, greatest(s.st, lag(v.view_ts) OVER (PARTITION BY v.user_id ORDER BY v.view_ts, v.kafka_partition, v.kafka_offset)) AS prev_ts
  FROM views v LEFT JOIN stored s ON v.user_id = s.user_id
),
pictured AS (SELECT post_id AS question_id, created_at, updated_at FROM posts WHERE kind = 'question' AND picture IS NOT NULL AND picture <> ''),
hot AS (
  SELECT q.question_id, q.created_at FROM pictured q
  WHERE (SELECT count(*) FROM posts a WHERE a.kind = 'answer' AND a.parent_id = q.question_id
         AND a.updated_at > TIMESTAMP '2024-01-21 00:00:00') >= 5
)
SELECT DISTINCT v.user_id, h.question_id, h.created_at AS item_time FROM visits v, hot h WHERE v.prev_ts IS NULL
