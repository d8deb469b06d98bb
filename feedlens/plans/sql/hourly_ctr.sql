-- Hourly CTR on the buckets that start closed hours.
WITH fb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS bucket_start,
         count(DISTINCT user_id) AS users,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions
  WHERE time >= TIMESTAMPTZ '2025-04-27 00:15:00+00' AND time < TIMESTAMPTZ '2025-05-04 00:00:00+00'
  GROUP BY 1),
hc AS (
  SELECT bucket_start, CAST(hour(bucket_start) AS INTEGER) AS hour,
         CASE WHEN bucket_start = date_trunc('hour', bucket_start)
               AND date_trunc('hour', bucket_start) + INTERVAL 1 HOUR <= TIMESTAMPTZ '2025-05-04 00:00:00+00'
              THEN 100.0 * sum(likes) OVER (PARTITION BY date_trunc('hour', bucket_start))
                   / nullif(sum(views) OVER (PARTITION BY date_trunc('hour', bucket_start)), 0) END AS ctr
  FROM fb)
SELECT timezone('UTC', bucket_start) AS bucket_start, hour, ctr FROM hc
