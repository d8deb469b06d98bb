-- Feed keys recorded more than once.
SELECT user_id, post_id, action, timezone('UTC', time) AS time, CAST(count(*) AS BIGINT) AS num_duplicates
FROM feed_actions GROUP BY user_id, post_id, action, time HAVING count(*) > 1
