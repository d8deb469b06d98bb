-- Cities in both groups whose share moved by more than 0.1 points.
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
tot AS (SELECT count(*) FILTER (WHERE grp = 'control') AS c_rows, count(*) FILTER (WHERE grp = 'on_drop') AS d_rows FROM groups),
s AS (
  SELECT city, count(*) FILTER (WHERE grp = 'control') AS control_n, count(*) FILTER (WHERE grp = 'on_drop') AS on_drop_n FROM groups GROUP BY 1),
p AS (
  SELECT city, CAST(control_n AS BIGINT) AS control_n, CAST(on_drop_n AS BIGINT) AS on_drop_n,
         100.0 * control_n / nullif(c_rows, 0) AS control_pct, 100.0 * on_drop_n / nullif(d_rows, 0) AS on_drop_pct
  FROM s, tot)
SELECT city, control_n, on_drop_n, control_pct, on_drop_pct, on_drop_pct - control_pct AS delta_pct, on_drop_n - control_n AS delta_n
FROM p WHERE city IS NOT NULL AND control_n > 0 AND on_drop_n > 0 AND abs(on_drop_pct - control_pct) > 0.1
