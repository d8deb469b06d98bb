-- Distinct user attribute tuples of the last 31 dates.
WITH prof AS (
  SELECT DISTINCT user_id, gender, os, source, age, country, city FROM feed_actions
  WHERE time >= TIMESTAMPTZ '2025-04-03 00:00:00+00' AND time < TIMESTAMPTZ '2025-05-04 00:00:00+00')
SELECT * FROM prof
