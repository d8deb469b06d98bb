-- New, retained and lost feed users of the eight closed weeks before 2025-05-04.
WITH uw AS (
  SELECT DISTINCT user_id, CAST(time AS DATE) - CAST(dayofweek(CAST(time AS DATE)) AS INTEGER) AS week
  FROM feed_actions),
fw AS (SELECT user_id, min(week) AS first_week FROM uw GROUP BY 1),
weeks AS (SELECT DISTINCT week FROM uw)
SELECT w.week,
       CAST((SELECT count(*) FROM fw WHERE fw.first_week = w.week) AS BIGINT) AS new_users,
       CAST((SELECT count(*) FROM uw a JOIN uw b ON a.user_id = b.user_id AND b.week = a.week - 7 WHERE a.week = w.week) AS BIGINT) AS retained_users,
       -CAST((SELECT count(*) FROM uw b WHERE b.week = w.week - 7
              AND NOT EXISTS (SELECT 1 FROM uw a WHERE a.user_id = b.user_id AND a.week = w.week)) AS BIGINT) AS lost_users
FROM weeks w
WHERE w.week - 7 IN (SELECT week FROM weeks)
  AND w.week BETWEEN DATE '2025-03-09' AND DATE '2025-04-27'
