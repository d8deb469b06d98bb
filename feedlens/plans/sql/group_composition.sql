-- Group make-up by gender, os, source, age group and start day.
WITH pd AS (
  SELECT user_id, CAST(time AS DATE) AS day, count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions WHERE CAST(time AS DATE) IN (DATE '2025-04-15', DATE '2025-04-16') GROUP BY 1, 2),
g AS (
  SELECT user_id, 'on_drop' AS grp, likes, views, day FROM pd WHERE day = DATE '2025-04-15'
  UNION ALL
  SELECT user_id, 'control', likes, views, day FROM pd WHERE day = DATE '2025-04-16'
    AND user_id NOT IN (SELECT user_id FROM pd WHERE day = DATE '2025-04-15')),
t AS (
  SELECT user_id, gender, os, country, city, source,
         CASE WHEN age IS NULL THEN NULL WHEN age <= 16 THEN '0-15' WHEN age <= 30 THEN '16-30' WHEN age <= 55 THEN '30-55' ELSE '55+' END AS age_group,
         min(CAST(time AS DATE)) AS start_day
  FROM feed_actions GROUP BY 1, 2, 3, 4, 5, 6, 7),
groups AS (
  SELECT g.user_id, g.grp, CAST(g.likes AS BIGINT) AS likes, CAST(g.views AS BIGINT) AS views, t.start_day,
         t.gender, t.os, t.country, t.city, t.age_group, t.source
  FROM g JOIN t USING (user_id) WHERE t.start_day <> g.day),
long AS (
  SELECT grp, 'gender' AS dimension, CAST(gender AS VARCHAR) AS value FROM groups
  UNION ALL SELECT grp, 'os', os FROM groups UNION ALL SELECT grp, 'source', source FROM groups
  UNION ALL SELECT grp, 'age_group', age_group FROM groups UNION ALL SELECT grp, 'start_day', strftime(start_day, '%Y-%m-%d') FROM groups),
c AS (SELECT grp, dimension, value, count(*) AS n FROM long GROUP BY 1, 2, 3)
SELECT grp, dimension, value, CAST(n AS BIGINT) AS n, 100.0 * n / sum(n) OVER (PARTITION BY grp, dimension) AS pct FROM c
