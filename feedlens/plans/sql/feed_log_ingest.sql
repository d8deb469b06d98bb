-- Accepted feed rows with their UTC date.
SELECT user_id, post_id, action, timezone('UTC', time) AS time, gender, age, country, city, os, source, exp_group, CAST(time AS DATE) AS event_date
FROM feed_actions
WHERE user_id IS NOT NULL AND post_id IS NOT NULL AND action IN ('view', 'like') AND time IS NOT NULL
