-- Distinct users per stored experiment group and their share.
WITH g AS (SELECT exp_group, count(DISTINCT user_id) AS users FROM feed_actions GROUP BY 1)
SELECT exp_group, CAST(users AS BIGINT) AS users, 100.0 * users / sum(users) OVER () AS pct FROM g
