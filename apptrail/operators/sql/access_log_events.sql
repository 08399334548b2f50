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
SELECT * FROM i WHERE user_id <> '' AND item_id IS NOT NULL
