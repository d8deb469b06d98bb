-- Pearson correlations of post lifetime, standardised views and likes, and CTR.
WITH posts AS (
  SELECT post_id,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes,
         100.0 * count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
         (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 / 86400 AS post_life_days
  FROM feed_actions GROUP BY post_id),
z AS (
  SELECT post_life_days, ctr,
         (views - (SELECT avg(views) FROM posts)) / nullif((SELECT stddev_samp(views) FROM posts), 0) AS views_z,
         (likes - (SELECT avg(likes) FROM posts)) / nullif((SELECT stddev_samp(likes) FROM posts), 0) AS likes_z
  FROM posts)
  SELECT 'post_life_days' AS a, 'views_z' AS b, CAST(count(*) FILTER (WHERE post_life_days IS NOT NULL AND views_z IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN count(*) FILTER (WHERE post_life_days IS NOT NULL AND views_z IS NOT NULL) >= 2 THEN
           greatest(-1.0, least(1.0, covar_samp(post_life_days, views_z) / nullif(stddev_samp(CASE WHEN views_z IS NOT NULL THEN post_life_days END) * stddev_samp(CASE WHEN post_life_days IS NOT NULL THEN views_z END), 0))) END AS r
  FROM z
UNION ALL
  SELECT 'post_life_days' AS a, 'likes_z' AS b, CAST(count(*) FILTER (WHERE post_life_days IS NOT NULL AND likes_z IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN count(*) FILTER (WHERE post_life_days IS NOT NULL AND likes_z IS NOT NULL) >= 2 THEN
           greatest(-1.0, least(1.0, covar_samp(post_life_days, likes_z) / nullif(stddev_samp(CASE WHEN likes_z IS NOT NULL THEN post_life_days END) * stddev_samp(CASE WHEN post_life_days IS NOT NULL THEN likes_z END), 0))) END AS r
  FROM z
UNION ALL
  SELECT 'post_life_days' AS a, 'ctr' AS b, CAST(count(*) FILTER (WHERE post_life_days IS NOT NULL AND ctr IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN count(*) FILTER (WHERE post_life_days IS NOT NULL AND ctr IS NOT NULL) >= 2 THEN
           greatest(-1.0, least(1.0, covar_samp(post_life_days, ctr) / nullif(stddev_samp(CASE WHEN ctr IS NOT NULL THEN post_life_days END) * stddev_samp(CASE WHEN post_life_days IS NOT NULL THEN ctr END), 0))) END AS r
  FROM z
UNION ALL
  SELECT 'views_z' AS a, 'likes_z' AS b, CAST(count(*) FILTER (WHERE views_z IS NOT NULL AND likes_z IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN count(*) FILTER (WHERE views_z IS NOT NULL AND likes_z IS NOT NULL) >= 2 THEN
           greatest(-1.0, least(1.0, covar_samp(views_z, likes_z) / nullif(stddev_samp(CASE WHEN likes_z IS NOT NULL THEN views_z END) * stddev_samp(CASE WHEN views_z IS NOT NULL THEN likes_z END), 0))) END AS r
  FROM z
UNION ALL
  SELECT 'views_z' AS a, 'ctr' AS b, CAST(count(*) FILTER (WHERE views_z IS NOT NULL AND ctr IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN count(*) FILTER (WHERE views_z IS NOT NULL AND ctr IS NOT NULL) >= 2 THEN
           greatest(-1.0, least(1.0, covar_samp(views_z, ctr) / nullif(stddev_samp(CASE WHEN ctr IS NOT NULL THEN views_z END) * stddev_samp(CASE WHEN views_z IS NOT NULL THEN ctr END), 0))) END AS r
  FROM z
UNION ALL
  SELECT 'likes_z' AS a, 'ctr' AS b, CAST(count(*) FILTER (WHERE likes_z IS NOT NULL AND ctr IS NOT NULL) AS BIGINT) AS n,
         CASE WHEN count(*) FILTER (WHERE likes_z IS NOT NULL AND ctr IS NOT NULL) >= 2 THEN
           greatest(-1.0, least(1.0, covar_samp(likes_z, ctr) / nullif(stddev_samp(CASE WHEN ctr IS NOT NULL THEN likes_z END) * stddev_samp(CASE WHEN likes_z IS NOT NULL THEN ctr END), 0))) END AS r
  FROM z
