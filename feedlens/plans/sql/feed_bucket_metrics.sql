-- Fifteen-minute feed metrics of the week before 2025-05-04.
WITH fb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS bucket_start,
         count(DISTINCT user_id) AS users,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions
  WHERE time >= TIMESTAMPTZ '2025-04-27 00:15:00+00' AND time < TIMESTAMPTZ '2025-05-04 00:00:00+00'
  GROUP BY 1)
SELECT timezone('UTC', bucket_start) AS bucket_start, CAST(users AS BIGINT) AS users, CAST(likes AS BIGINT) AS likes, CAST(views AS BIGINT) AS views FROM fb
