-- Profiles by gender, os and source.
WITH prof AS (
  SELECT DISTINCT user_id, gender, os, source, age, country, city FROM feed_actions
  WHERE time >= TIMESTAMPTZ '2025-04-03 00:00:00+00' AND time < TIMESTAMPTZ '2025-05-04 00:00:00+00')
SELECT dimension, value, CAST(users AS BIGINT) AS users, 100.0 * users / (SELECT count(*) FROM prof) AS pct FROM (
  SELECT 'gender' AS dimension, CAST(gender AS VARCHAR) AS value, count(*) AS users FROM prof GROUP BY 2
  UNION ALL SELECT 'os', os, count(*) FROM prof GROUP BY 2
  UNION ALL SELECT 'source', source, count(*) FROM prof GROUP BY 2)
