-- Closed 15-minute and hourly windows of both logs.
WITH closes AS (
  SELECT 'feed' AS product, max(time) - INTERVAL 15 MINUTE AS close FROM feed_actions
  UNION ALL SELECT 'messenger', max(time) - INTERVAL 15 MINUTE FROM message_actions),
f AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS b, count(DISTINCT user_id) AS users,
         count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions GROUP BY 1),
m AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS b, count(DISTINCT user_id) AS users, count(*) AS messages_sent FROM message_actions GROUP BY 1),
h AS (
  SELECT date_trunc('hour', time) AS b, count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions GROUP BY 1),
w AS (
  SELECT 'feed' AS product, '15 minutes' AS width, b, b + INTERVAL 15 MINUTE AS e, 'users' AS metric, CAST(users AS DOUBLE) AS value FROM f
  UNION ALL SELECT 'feed', '15 minutes', b, b + INTERVAL 15 MINUTE, 'likes', likes FROM f
  UNION ALL SELECT 'feed', '15 minutes', b, b + INTERVAL 15 MINUTE, 'views', views FROM f
  UNION ALL SELECT 'messenger', '15 minutes', b, b + INTERVAL 15 MINUTE, 'users', users FROM m
  UNION ALL SELECT 'messenger', '15 minutes', b, b + INTERVAL 15 MINUTE, 'messages_sent', messages_sent FROM m
  UNION ALL SELECT 'feed', '1 hour', b, b + INTERVAL 1 HOUR, 'likes', likes FROM h
  UNION ALL SELECT 'feed', '1 hour', b, b + INTERVAL 1 HOUR, 'views', views FROM h
  UNION ALL SELECT 'feed', '1 hour', b, b + INTERVAL 1 HOUR, 'ctr', 100.0 * likes / views FROM h WHERE views > 0),
closed AS (SELECT w.* FROM w JOIN closes USING (product) WHERE w.e <= closes.close)
SELECT product, width, timezone('UTC', b) AS bucket_start, metric, value FROM closed
