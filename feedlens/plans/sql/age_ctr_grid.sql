-- Age and CTR cells per source.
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
         os, gender, source, CAST(views AS BIGINT) AS views, CAST(unique_posts AS BIGINT) AS unique_posts, ctr FROM u0)
SELECT source, CAST(5 * floor(age / 5) AS INTEGER) AS age_lo, CAST(5 * floor(ctr / 5) AS DOUBLE) AS ctr_lo, CAST(count(*) AS BIGINT) AS n
FROM users WHERE age IS NOT NULL AND ctr IS NOT NULL GROUP BY 1, 2, 3
