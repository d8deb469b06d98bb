-- Summary statistics of the post metrics.
WITH posts AS (
  SELECT post_id,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes,
         100.0 * count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
         (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 / 86400 AS post_life_days
  FROM feed_actions GROUP BY post_id),
long AS (
  SELECT 'views' AS metric, CAST(views AS DOUBLE) AS v FROM posts UNION ALL SELECT 'likes', likes FROM posts
  UNION ALL SELECT 'ctr', ctr FROM posts UNION ALL SELECT 'post_life_days', post_life_days FROM posts)
SELECT metric, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY metric
