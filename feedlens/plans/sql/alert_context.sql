-- The last 384 points of every alert metric with bounds.
WITH fb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS bucket_start,
         count(DISTINCT user_id) AS users,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions
  WHERE time >= TIMESTAMPTZ '2025-04-27 00:15:00+00' AND time < TIMESTAMPTZ '2025-05-04 00:00:00+00'
  GROUP BY 1),
mb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS bucket_start,
         count(DISTINCT user_id) AS users, count(*) AS messages_sent
  FROM message_actions
  WHERE time >= TIMESTAMPTZ '2025-04-27 00:15:00+00' AND time < TIMESTAMPTZ '2025-05-04 00:00:00+00'
  GROUP BY 1),
hc AS (
  SELECT bucket_start, CAST(hour(bucket_start) AS INTEGER) AS hour,
         CASE WHEN bucket_start = date_trunc('hour', bucket_start)
               AND date_trunc('hour', bucket_start) + INTERVAL 1 HOUR <= TIMESTAMPTZ '2025-05-04 00:00:00+00'
              THEN 100.0 * sum(likes) OVER (PARTITION BY date_trunc('hour', bucket_start))
                   / nullif(sum(views) OVER (PARTITION BY date_trunc('hour', bucket_start)), 0) END AS ctr
  FROM fb),
pts AS (
  SELECT 'feed' AS product, 'users' AS metric, bucket_start, CAST(users AS DOUBLE) AS value FROM fb
  UNION ALL SELECT 'feed', 'likes', bucket_start, likes FROM fb
  UNION ALL SELECT 'feed', 'views', bucket_start, views FROM fb
  UNION ALL SELECT 'feed', 'ctr', bucket_start, ctr FROM hc WHERE ctr IS NOT NULL
  UNION ALL SELECT 'messenger', 'users', bucket_start, users FROM mb
  UNION ALL SELECT 'messenger', 'messages_sent', bucket_start, messages_sent FROM mb),
coef AS (SELECT * FROM (VALUES ('feed', 'users', 1.5), ('feed', 'likes', 0.6), ('feed', 'views', 0.6),
                               ('feed', 'ctr', 0.5), ('messenger', 'users', 1.4), ('messenger', 'messages_sent', 1.4)) AS t(product, metric, c)),
bounds AS (
  SELECT p.product, p.metric, CAST(hour(bucket_start) AS INTEGER) AS hour,
         quantile_cont(value, 0.25) - any_value(c) * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS lower,
         quantile_cont(value, 0.75) + any_value(c) * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS upper
  FROM pts p JOIN coef USING (product, metric)
  GROUP BY 1, 2, 3),
scored AS (
  SELECT p.product, p.metric, p.bucket_start, p.value, b.lower, b.upper,
         (p.value < b.lower OR p.value > b.upper) AS is_outlier,
         CASE WHEN p.value < b.lower THEN 100 * p.value / nullif(b.lower, 0)
              WHEN p.value > b.upper THEN 100 * p.value / nullif(b.upper, 0) END AS ratio
  FROM pts p JOIN bounds b ON p.product = b.product AND p.metric = b.metric AND CAST(hour(p.bucket_start) AS INTEGER) = b.hour)
SELECT product, metric, timezone('UTC', bucket_start) AS bucket_start, value, lower, upper FROM (
  SELECT *, row_number() OVER (PARTITION BY product, metric ORDER BY bucket_start DESC) AS rn FROM scored) WHERE rn <= 384
