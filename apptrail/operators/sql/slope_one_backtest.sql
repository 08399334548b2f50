WITH r AS (
  SELECT user_id, item_id, read_at < TIMESTAMP '2024-02-01 00:00:00' AS early, CAST(least(count(*), 5) AS DOUBLE) AS rating
  FROM item_reads WHERE kind = 'article' GROUP BY ALL
), k AS (SELECT * FROM r WHERE early),
t AS (SELECT * FROM r WHERE NOT early AND (user_id, item_id) NOT IN (SELECT (user_id, item_id) FROM k)),
dev AS (
  SELECT a.item_id AS i, b.item_id AS j, count(*) AS freq, avg(a.rating - b.rating) AS dev
  FROM k a JOIN k b ON a.user_id = b.user_id GROUP BY ALL
), g AS (
  SELECT t.user_id, t.item_id, sum((dev + k.rating) * freq) / sum(freq) AS weighted, avg(dev + k.rating) AS unweighted
  FROM t JOIN k ON k.user_id = t.user_id JOIN dev ON i = t.item_id AND j = k.item_id GROUP BY ALL
), p AS (
  SELECT t.rating, weighted, unweighted, (SELECT avg(rating) FROM k WHERE k.item_id = t.item_id) AS item_mean
  FROM t LEFT JOIN g ON g.user_id = t.user_id AND g.item_id = t.item_id
), m AS (
  SELECT 'weighted' AS method, weighted AS guess, * FROM p
  UNION ALL SELECT 'unweighted', unweighted, * FROM p
  UNION ALL SELECT 'item_mean', item_mean, * FROM p
)
SELECT v.method, count(rating) AS tested, count(guess) AS predicted, count(weighted + unweighted + item_mean) AS compared,
  avg(abs(guess - rating)) FILTER (WHERE weighted + unweighted + item_mean IS NOT NULL) AS mae,
  sqrt(avg((guess - rating) ** 2) FILTER (WHERE weighted + unweighted + item_mean IS NOT NULL)) AS rmse
FROM (VALUES ('weighted'), ('unweighted'), ('item_mean')) v(method) LEFT JOIN m ON m.method = v.method GROUP BY v.method
