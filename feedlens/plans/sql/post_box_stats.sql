-- Box statistics of post views, likes and CTR.
WITH posts AS (
  SELECT post_id,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes,
         100.0 * count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
         (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 / 86400 AS post_life_days
  FROM feed_actions GROUP BY post_id),
long AS (SELECT 'views' AS metric, CAST(views AS DOUBLE) AS v FROM posts UNION ALL SELECT 'likes', likes FROM posts UNION ALL SELECT 'ctr', ctr FROM posts),
q AS (SELECT metric, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM long WHERE v IS NOT NULL GROUP BY metric)
SELECT q.metric, CAST(q.n AS BIGINT) AS n, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker, max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM long JOIN q USING (metric) WHERE v IS NOT NULL GROUP BY q.metric, q.n, q1, median, q3
