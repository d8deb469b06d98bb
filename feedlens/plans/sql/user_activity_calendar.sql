WITH active AS (
  SELECT 'feed' AS product, user_id, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
  UNION SELECT 'messenger', user_id, CAST(timezone('UTC', time) AS DATE) FROM message_actions),
users AS (
  SELECT product, user_id, min(day) AS first_day, max(day) AS last_day, count(*) AS active_days, list(day) AS days
  FROM active GROUP BY ALL)
SELECT product, user_id, first_day, last_day, active_days,
       array_to_string(list_transform(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY),
                                      lambda d: CASE WHEN list_contains(days, CAST(d AS DATE)) THEN '1' ELSE '0' END), '') AS calendar
FROM users
