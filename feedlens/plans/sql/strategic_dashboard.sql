WITH u AS (
  SELECT 'feed' AS product, user_id, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
  UNION SELECT 'messenger', user_id, CAST(timezone('UTC', time) AS DATE) FROM message_actions
  UNION SELECT 'all', user_id, CAST(timezone('UTC', time) AS DATE) FROM feed_actions
  UNION SELECT 'all', user_id, CAST(timezone('UTC', time) AS DATE) FROM message_actions),
d AS (SELECT DISTINCT product, day FROM u),
f AS (SELECT product, user_id, min(day) AS first FROM u GROUP BY ALL),
n AS (SELECT product, first AS day, count(*) AS new_users FROM f GROUP BY ALL)
SELECT d.product, d.day, count(DISTINCT user_id) FILTER (WHERE u.day = d.day) AS dau,
       count(DISTINCT user_id) FILTER (WHERE u.day > d.day - 7) AS wau, count(DISTINCT user_id) AS mau,
       coalesce(any_value(new_users), 0) AS new_users,
       count(DISTINCT user_id) FILTER (WHERE u.day = d.day) / count(DISTINCT user_id) AS stickiness
FROM d JOIN u ON u.product = d.product AND u.day <= d.day AND u.day > d.day - 30
LEFT JOIN n ON n.product = d.product AND n.day = d.day
GROUP BY d.product, d.day
