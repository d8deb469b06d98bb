-- Nulls per declared column of both logs.
SELECT 'feed_actions' AS table_name, column_name, CAST(nulls AS BIGINT) AS nulls, CAST(row_count AS BIGINT) AS row_count
FROM (
  SELECT count(*) AS row_count,
         count(*) FILTER (WHERE user_id IS NULL) AS user_id, count(*) FILTER (WHERE post_id IS NULL) AS post_id,
         count(*) FILTER (WHERE action IS NULL) AS action, count(*) FILTER (WHERE time IS NULL) AS time,
         count(*) FILTER (WHERE gender IS NULL) AS gender, count(*) FILTER (WHERE age IS NULL) AS age,
         count(*) FILTER (WHERE country IS NULL) AS country, count(*) FILTER (WHERE city IS NULL) AS city,
         count(*) FILTER (WHERE os IS NULL) AS os, count(*) FILTER (WHERE source IS NULL) AS source,
         count(*) FILTER (WHERE exp_group IS NULL) AS exp_group
  FROM feed_actions)
UNPIVOT (nulls FOR column_name IN (user_id, post_id, action, time, gender, age, country, city, os, source, exp_group))
UNION ALL
SELECT 'message_actions', column_name, CAST(nulls AS BIGINT), CAST(row_count AS BIGINT)
FROM (
  SELECT count(*) AS row_count,
         count(*) FILTER (WHERE user_id IS NULL) AS user_id, count(*) FILTER (WHERE receiver_id IS NULL) AS receiver_id,
         count(*) FILTER (WHERE time IS NULL) AS time,
         count(*) FILTER (WHERE gender IS NULL) AS gender, count(*) FILTER (WHERE age IS NULL) AS age,
         count(*) FILTER (WHERE country IS NULL) AS country, count(*) FILTER (WHERE city IS NULL) AS city,
         count(*) FILTER (WHERE os IS NULL) AS os, count(*) FILTER (WHERE source IS NULL) AS source,
         count(*) FILTER (WHERE exp_group IS NULL) AS exp_group
  FROM message_actions)
UNPIVOT (nulls FOR column_name IN (user_id, receiver_id, time, gender, age, country, city, os, source, exp_group))
