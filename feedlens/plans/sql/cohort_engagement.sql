-- Ads-row engagement of the 2025-04-08 and 2025-04-01 cohorts over their first week.
WITH starts AS (SELECT user_id, min(CAST(time AS DATE)) AS start_day FROM feed_actions GROUP BY 1),
members AS (SELECT * FROM starts WHERE start_day IN (DATE '2025-04-08', DATE '2025-04-01')),
pud AS (
  SELECT user_id, CAST(time AS DATE) AS day, count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views, count(DISTINCT post_id) AS posts
  FROM feed_actions WHERE source = 'ads' GROUP BY 1, 2),
j AS (SELECT m.start_day, CAST(p.day - m.start_day AS INTEGER) AS day_n, p.* FROM pud p JOIN members m USING (user_id)),
per AS (
  SELECT start_day, day_n, count(*) AS users, sum(likes) AS likes, sum(views) AS views, sum(posts) AS unique_views
  FROM j WHERE day_n BETWEEN 0 AND 7 GROUP BY 1, 2)
SELECT CASE WHEN start_day = DATE '2025-04-08' THEN 'campaign-sourced' ELSE 'non-campaign control' END AS label,
       start_day, day_n, CAST(users AS BIGINT) AS users, CAST(max(users) OVER (PARTITION BY start_day) AS BIGINT) AS base,
       CAST(likes AS BIGINT) AS likes, CAST(views AS BIGINT) AS views, CAST(unique_views AS BIGINT) AS unique_views,
       likes / users AS likes_per_user, unique_views / users AS views_per_user, likes / nullif(views, 0) AS ctr
FROM per
