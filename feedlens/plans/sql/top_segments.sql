-- Top countries and cities with and without the leading country.
WITH prof AS (
  SELECT DISTINCT user_id, gender, os, source, age, country, city FROM feed_actions
  WHERE time >= TIMESTAMPTZ '2025-04-03 00:00:00+00' AND time < TIMESTAMPTZ '2025-05-04 00:00:00+00'),
leader AS (SELECT country FROM prof GROUP BY country ORDER BY count(*) DESC, country ASC NULLS LAST LIMIT 1),
rest AS (SELECT * FROM prof WHERE country IS NULL OR country <> (SELECT country FROM leader)),
lists AS (
  SELECT 'countries' AS list, country AS value, count(*) AS users, (SELECT count(*) FROM prof) AS base, 5 AS k FROM prof GROUP BY country
  UNION ALL SELECT 'cities', city, count(*), (SELECT count(*) FROM prof), 7 FROM prof GROUP BY city
  UNION ALL SELECT 'countries_excl_leader', country, count(*), (SELECT count(*) FROM rest), 7 FROM rest GROUP BY country
  UNION ALL SELECT 'cities_excl_leader', city, count(*), (SELECT count(*) FROM rest), 7 FROM rest GROUP BY city),
ranked AS (SELECT *, row_number() OVER (PARTITION BY list ORDER BY users DESC, value ASC NULLS LAST) AS rank FROM lists)
SELECT list, CAST(rank AS INTEGER) AS rank, value, CAST(users AS BIGINT) AS users, 100.0 * users / base AS pct FROM ranked WHERE rank <= k
