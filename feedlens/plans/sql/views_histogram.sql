-- Histogram of views per user by source on 20 shared equal-width bins.
WITH u0 AS (
  SELECT user_id, age, country, os, gender, source,
         count(*) FILTER (WHERE action = 'view') AS views, count(DISTINCT post_id) AS unique_posts,
         100.0 * count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
  FROM feed_actions
  WHERE time >= TIMESTAMPTZ '2025-04-03 00:00:00+00' AND time < TIMESTAMPTZ '2025-05-04 00:00:00+00'
  GROUP BY user_id, age, country, os, gender, source),
lead AS (SELECT country FROM u0 GROUP BY country ORDER BY count(*) DESC, country ASC NULLS LAST LIMIT 1),
users AS (
  SELECT user_id, age, CASE WHEN country = (SELECT country FROM lead) THEN country ELSE 'non-' || (SELECT country FROM lead) END AS country,
         os, gender, source, CAST(views AS BIGINT) AS views, CAST(unique_posts AS BIGINT) AS unique_posts, ctr FROM u0),
w AS (SELECT CAST(min(views) AS DOUBLE) AS lo, CAST(max(views) AS DOUBLE) AS hi, (CAST(max(views) AS DOUBLE) - min(views)) / 20 AS width FROM users),
binned AS (
  SELECT source, CAST(len(list_filter(range(1, 20), lambda i: w.lo + i * w.width <= views)) AS INTEGER) AS bin
  FROM users, w WHERE w.width > 0
  UNION ALL SELECT source, 0 FROM users, w WHERE w.width = 0),
counts AS (SELECT source, bin, count(*) AS n FROM binned GROUP BY 1, 2),
skeleton AS (SELECT DISTINCT source, CAST(b AS INTEGER) AS bin FROM users, range(20) t(b))
SELECT s.source, s.bin, w.lo + s.bin * w.width AS lo,
       CASE WHEN w.width = 0 THEN w.lo WHEN s.bin = 19 THEN w.hi ELSE w.lo + (s.bin + 1) * w.width END AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM skeleton s CROSS JOIN w LEFT JOIN counts c ON s.source IS NOT DISTINCT FROM c.source AND s.bin = c.bin
