-- Per-post engagement over the whole history.
WITH posts AS (
  SELECT post_id,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes,
         100.0 * count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
         (epoch_us(max(time)) - epoch_us(min(time))) / 1e6 / 86400 AS post_life_days
  FROM feed_actions GROUP BY post_id)
SELECT post_id, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes, ctr, post_life_days FROM posts
