-- Fifteen-minute messenger metrics of the week before 2025-05-04.
WITH mb AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS bucket_start,
         count(DISTINCT user_id) AS users, count(*) AS messages_sent
  FROM message_actions
  WHERE time >= TIMESTAMPTZ '2025-04-27 00:15:00+00' AND time < TIMESTAMPTZ '2025-05-04 00:00:00+00'
  GROUP BY 1)
SELECT timezone('UTC', bucket_start) AS bucket_start, CAST(users AS BIGINT) AS users, CAST(messages_sent AS BIGINT) AS messages_sent FROM mb
