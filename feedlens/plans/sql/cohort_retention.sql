-- Daily retention of the cohorts started 2025-04-06 to 2025-04-12 by source.
WITH ud AS (
  SELECT user_id, CAST(time AS DATE) AS day,
         bool_or(source = 'ads') AS ads, bool_or(source = 'organic') AS organic
  FROM feed_actions GROUP BY 1, 2),
starts AS (SELECT user_id, min(day) AS start_day FROM ud GROUP BY 1),
m AS (
  SELECT s.start_day, u.day, u.ads, u.organic FROM ud u JOIN starts s USING (user_id)
  WHERE s.start_day BETWEEN DATE '2025-04-06' AND DATE '2025-04-12' AND u.day >= s.start_day AND u.day < DATE '2025-04-27'),
per AS (
  SELECT start_day, day, count(*) AS n_all, count(*) FILTER (WHERE ads) AS n_ads, count(*) FILTER (WHERE organic) AS n_organic
  FROM m GROUP BY 1, 2),
long AS (
  SELECT start_day, day, 'all' AS segment, n_all AS users FROM per
  UNION ALL SELECT start_day, day, 'ads', n_ads FROM per
  UNION ALL SELECT start_day, day, 'organic', n_organic FROM per),
ret AS (
  SELECT start_day, day, segment, CAST(users AS BIGINT) AS users,
         CAST(max(users) OVER (PARTITION BY start_day, segment) AS BIGINT) AS base,
         100.0 * users / nullif(max(users) OVER (PARTITION BY start_day, segment), 0) AS pct
  FROM long)
SELECT * FROM ret
