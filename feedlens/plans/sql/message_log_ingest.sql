-- Accepted message rows with their UTC date.
SELECT user_id, receiver_id, timezone('UTC', time) AS time, gender, age, country, city, os, source, exp_group, CAST(time AS DATE) AS event_date
FROM message_actions
WHERE user_id IS NOT NULL AND time IS NOT NULL
