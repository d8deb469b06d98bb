-- Standardised post views and likes.
WITH posts AS (
  SELECT post_id,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes,
         100.0 * count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
         (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 / 86400 AS post_life_days
  FROM feed_actions GROUP BY post_id)
SELECT post_id, (views - (SELECT avg(views) FROM posts)) / nullif((SELECT stddev_samp(views) FROM posts), 0) AS views_z,
       (likes - (SELECT avg(likes) FROM posts)) / nullif((SELECT stddev_samp(likes) FROM posts), 0) AS likes_z FROM posts
