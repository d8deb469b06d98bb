-- Seven days of feed KPIs before 2025-05-04.
SELECT CAST(time AS DATE) AS day,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       round_even(100.0 * count(*) FILTER (WHERE action = 'like')
                  / nullif(count(*) FILTER (WHERE action = 'view'), 0) * 100, 0) / 100 AS ctr
FROM feed_actions
WHERE time >= TIMESTAMPTZ '2025-04-27 00:00:00+00' AND time < TIMESTAMPTZ '2025-05-04 00:00:00+00'
GROUP BY 1
