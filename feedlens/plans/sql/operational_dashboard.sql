WITH actions AS (
  SELECT 'feed' AS product, user_id, timezone('UTC', time) AS t, action FROM feed_actions
  UNION ALL SELECT 'messenger', user_id, timezone('UTC', time), NULL FROM message_actions),
quarters AS (
  SELECT product, day, q, CAST(day AS TIMESTAMP) + to_minutes(15 * q) AS until_time
  FROM (SELECT DISTINCT product, CAST(t AS DATE) AS day FROM actions), generate_series(1, 96) AS g(q)),
entries AS (
  SELECT product, CAST(t AS DATE) AS day, user_id, min(t) AS entered FROM actions GROUP BY ALL),
users AS (
  SELECT q.product, q.day, q.q, q.until_time, count(e.user_id) AS users
  FROM quarters q LEFT JOIN entries e ON e.product = q.product AND e.day = q.day AND e.entered < q.until_time GROUP BY ALL),
counts AS (
  SELECT q.product, q.day, q.q, count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes, count(a.t) AS n
  FROM quarters q LEFT JOIN actions a ON a.product = q.product AND CAST(a.t AS DATE) = q.day AND a.t < q.until_time GROUP BY ALL)
SELECT u.product, u.day, u.until_time, u.users,
       CASE WHEN u.product = 'feed' THEN views END AS views, CASE WHEN u.product = 'feed' THEN likes END AS likes,
       CASE WHEN u.product = 'messenger' THEN n END AS messages_sent,
       d.users AS users_day_before, w.users AS users_week_before
FROM users u JOIN counts c USING (product, day, q)
LEFT JOIN users d ON d.product = u.product AND d.q = u.q AND d.day = u.day - 1
LEFT JOIN users w ON w.product = u.product AND w.q = u.q AND w.day = u.day - 7
