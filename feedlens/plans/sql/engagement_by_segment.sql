-- Box statistics of user views and CTR per segment value.
WITH u0 AS (
  SELECT user_id, age, country, os, gender, source,
         count(*) FILTER (WHERE action = 'view') AS views, count(DISTINCT post_id) AS unique_posts,
         100.0 * count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
  FROM feed_actions
  WHERE time >= TIMESTAMPTZ '2025-04-03 00:00:00+00' AND time < TIMESTAMPTZ '2025-05-04 00:00:00+00'
  GROUP BY user_id, age, country, os, gender, source),
lead AS (SELECT country FROM u0 GROUP BY country ORDER BY count(*) DESC, country ASC NULLS LAST LIMIT 1),
users AS (
  SELECT user_id, age, CASE WHEN country = (SELECT country FROM lead) THEN country ELSE 'non-' || (SELECT country FROM lead) END AS country,
         os, gender, source, CAST(views AS BIGINT) AS views, CAST(unique_posts AS BIGINT) AS unique_posts, ctr FROM u0),
long AS (
  SELECT 'country' AS dimension, country AS value, 'views' AS metric, CAST(views AS DOUBLE) AS v FROM users UNION ALL SELECT 'country', country, 'ctr', ctr FROM users
  UNION ALL SELECT 'gender', CAST(gender AS VARCHAR), 'views', views FROM users UNION ALL SELECT 'gender', CAST(gender AS VARCHAR), 'ctr', ctr FROM users
  UNION ALL SELECT 'os', os, 'views', views FROM users UNION ALL SELECT 'os', os, 'ctr', ctr FROM users
  UNION ALL SELECT 'source', source, 'views', views FROM users UNION ALL SELECT 'source', source, 'ctr', ctr FROM users),
q AS (SELECT dimension, value, metric, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM long WHERE v IS NOT NULL GROUP BY 1, 2, 3)
SELECT q.dimension, q.value, q.metric, CAST(q.n AS BIGINT) AS n, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker, max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM long JOIN q ON long.dimension = q.dimension AND long.value IS NOT DISTINCT FROM q.value AND long.metric = q.metric
WHERE v IS NOT NULL GROUP BY q.dimension, q.value, q.metric, q.n, q1, median, q3
