-- Mean active users and new posts per clock hour, by hour of day.
WITH active AS (SELECT date_trunc('hour', time) AS h, count(DISTINCT user_id) AS users FROM feed_actions GROUP BY 1),
firsts AS (SELECT post_id, min(date_trunc('hour', time)) AS h FROM feed_actions GROUP BY 1),
news AS (SELECT h, count(*) AS new_posts FROM firsts GROUP BY 1)
SELECT CAST(hour(timezone('UTC', a.h)) AS INTEGER) AS hour_of_day, avg(users) AS mean_users, avg(coalesce(new_posts, 0)) AS mean_new_posts
FROM active a LEFT JOIN news n ON a.h = n.h GROUP BY 1
