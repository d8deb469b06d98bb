-- Daily active users and posts before 2025-05-04.
SELECT CAST(time AS DATE) AS day, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT post_id) AS BIGINT) AS posts
FROM feed_actions WHERE time < TIMESTAMPTZ '2025-05-04 00:00:00+00' GROUP BY 1
