-- Quartile class of each post by views.
WITH posts AS (
  SELECT post_id,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes,
         100.0 * count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
         (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 / 86400 AS post_life_days
  FROM feed_actions GROUP BY post_id),
e AS (SELECT quantile_cont(views, 0.25) AS e1, quantile_cont(views, 0.5) AS e2, quantile_cont(views, 0.75) AS e3 FROM posts)
SELECT post_id, CAST(views AS BIGINT) AS views, CAST((e1 < views)::INT + (e2 < views)::INT + (e3 < views)::INT AS INTEGER) AS bin FROM posts, e
