WITH a AS (
  SELECT user_id, time, action, FALSE AS sent FROM feed_actions
  UNION ALL SELECT user_id, time, NULL, TRUE FROM message_actions),
b AS (SELECT *, lag(time) OVER (PARTITION BY user_id ORDER BY time) AS before FROM a),
s AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR time - before > INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_id ORDER BY time RANGE UNBOUNDED PRECEDING) AS session
  FROM b)
SELECT user_id, timezone('UTC', min(time)) AS session_start, timezone('UTC', max(time)) AS session_end,
       count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE sent) AS messages_sent, count(*) AS actions
FROM s GROUP BY user_id, session
