-- Median CTR and split shares per test and arm.
WITH arms AS (
  SELECT test_id, 'control' AS arm, control_group AS exp_group, start_time, end_time FROM ab_tests
  UNION ALL SELECT test_id, 'target', target_group, start_time, end_time FROM ab_tests),
units AS (
  SELECT a.test_id, f.user_id, a.arm,
         CAST(count(*) FILTER (WHERE f.action = 'like') AS BIGINT) AS likes,
         CAST(count(*) FILTER (WHERE f.action = 'view') AS BIGINT) AS views,
         CAST(count(*) FILTER (WHERE f.action = 'like') AS DOUBLE) / nullif(count(*) FILTER (WHERE f.action = 'view'), 0) AS ctr,
         max(f.os) AS os, max(f.gender) AS gender, max(f.source) AS source, max(f.age) AS age, max(f.country) AS country
  FROM feed_actions f JOIN arms a ON f.exp_group = a.exp_group AND f.time >= a.start_time AND f.time < a.end_time
  GROUP BY 1, 2, 3)
SELECT test_id, arm, CAST(count(*) AS BIGINT) AS users, CAST(count(ctr) AS BIGINT) AS n, quantile_cont(ctr, 0.5) AS median_ctr,
       100.0 * count(*) FILTER (WHERE ctr <= 0.22) / nullif(count(ctr), 0) AS low_pct,
       100.0 * count(*) FILTER (WHERE ctr > 0.22) / nullif(count(ctr), 0) AS high_pct
FROM units GROUP BY 1, 2
