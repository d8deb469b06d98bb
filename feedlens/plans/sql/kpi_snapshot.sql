-- KPI card of 2025-05-03: four metrics with status.
WITH t AS (
  SELECT count(*) AS n,
         count(DISTINCT user_id) AS active_users,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions
  WHERE time >= TIMESTAMPTZ '2025-05-03 00:00:00+00' AND time < TIMESTAMPTZ '2025-05-04 00:00:00+00'
)
SELECT m.metric,
       CASE WHEN n > 0 THEN CASE m.metric
            WHEN 'active_users' THEN CAST(active_users AS DOUBLE)
            WHEN 'likes' THEN CAST(likes AS DOUBLE)
            WHEN 'views' THEN CAST(views AS DOUBLE)
            ELSE round_even(100.0 * likes / nullif(views, 0) * 100, 0) / 100 END END AS value,
       CASE WHEN n > 0 THEN 'ok' ELSE 'missing' END AS status
FROM t, (VALUES ('active_users'), ('likes'), ('views'), ('ctr')) AS m(metric)
