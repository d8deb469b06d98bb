-- Retention grid of the 'all' segment.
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
SELECT start_day,
       max(pct) FILTER (WHERE day - start_day = 0) AS day_0,
       max(pct) FILTER (WHERE day - start_day = 1) AS day_1,
       max(pct) FILTER (WHERE day - start_day = 2) AS day_2,
       max(pct) FILTER (WHERE day - start_day = 3) AS day_3,
       max(pct) FILTER (WHERE day - start_day = 4) AS day_4,
       max(pct) FILTER (WHERE day - start_day = 5) AS day_5,
       max(pct) FILTER (WHERE day - start_day = 6) AS day_6,
       max(pct) FILTER (WHERE day - start_day = 7) AS day_7,
       max(pct) FILTER (WHERE day - start_day = 8) AS day_8,
       max(pct) FILTER (WHERE day - start_day = 9) AS day_9,
       max(pct) FILTER (WHERE day - start_day = 10) AS day_10,
       max(pct) FILTER (WHERE day - start_day = 11) AS day_11,
       max(pct) FILTER (WHERE day - start_day = 12) AS day_12,
       max(pct) FILTER (WHERE day - start_day = 13) AS day_13,
       max(pct) FILTER (WHERE day - start_day = 14) AS day_14,
       max(pct) FILTER (WHERE day - start_day = 15) AS day_15,
       max(pct) FILTER (WHERE day - start_day = 16) AS day_16,
       max(pct) FILTER (WHERE day - start_day = 17) AS day_17,
       max(pct) FILTER (WHERE day - start_day = 18) AS day_18,
       max(pct) FILTER (WHERE day - start_day = 19) AS day_19,
       max(pct) FILTER (WHERE day - start_day = 20) AS day_20
FROM ret WHERE segment = 'all' GROUP BY start_day
