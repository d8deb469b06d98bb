-- Hourly active users over the whole log.
SELECT timezone('UTC', date_trunc('hour', time)) AS hour, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM feed_actions GROUP BY date_trunc('hour', time)
