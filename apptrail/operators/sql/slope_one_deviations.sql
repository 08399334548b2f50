WITH r AS (SELECT user_id, item_id, CAST(least(count(*), 5) AS DOUBLE) AS rating FROM item_reads WHERE kind = 'article' GROUP BY user_id, item_id),
dev AS (
  SELECT a.item_id AS item_i, b.item_id AS item_j, count(*) AS freq, avg(a.rating - b.rating) AS dev
  FROM r a JOIN r b ON a.user_id = b.user_id GROUP BY a.item_id, b.item_id
)
SELECT * FROM dev
