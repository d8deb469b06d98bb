-- Activity cube of every day of the span by os, gender and age band.
WITH f AS (
  SELECT CAST(time AS DATE) AS event_date, user_id,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes,
         max(os) AS f_os, max(gender) AS f_gender, max(age) AS f_age
  FROM feed_actions WHERE TRUE GROUP BY 1, 2),
s AS (
  SELECT CAST(time AS DATE) AS event_date, user_id,
         count(*) FILTER (WHERE receiver_id IS NOT NULL) AS messages_sent,
         count(DISTINCT receiver_id) AS users_sent,
         max(os) AS s_os, max(gender) AS s_gender, max(age) AS s_age
  FROM message_actions WHERE TRUE GROUP BY 1, 2),
r AS (
  SELECT CAST(time AS DATE) AS event_date, receiver_id AS user_id,
         count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM message_actions WHERE receiver_id IS NOT NULL AND TRUE GROUP BY 1, 2),
k AS (SELECT event_date, user_id FROM f UNION SELECT event_date, user_id FROM s UNION SELECT event_date, user_id FROM r),
ud AS (
  SELECT k.event_date, k.user_id,
         coalesce(f_os, s_os) AS os,
         CAST(coalesce(f_gender, s_gender) AS VARCHAR) AS gender,
         CASE WHEN coalesce(f_age, s_age) IS NULL THEN NULL
              WHEN coalesce(f_age, s_age) <= 25 THEN '0-25'
              WHEN coalesce(f_age, s_age) <= 55 THEN '26-55'
              ELSE '55+' END AS age,
         CAST(coalesce(views, 0) AS BIGINT) AS views,
         CAST(coalesce(likes, 0) AS BIGINT) AS likes,
         CAST(coalesce(messages_received, 0) AS BIGINT) AS messages_received,
         CAST(coalesce(messages_sent, 0) AS BIGINT) AS messages_sent,
         CAST(coalesce(users_received, 0) AS BIGINT) AS users_received,
         CAST(coalesce(users_sent, 0) AS BIGINT) AS users_sent
  FROM k LEFT JOIN f USING (event_date, user_id) LEFT JOIN s USING (event_date, user_id)
       LEFT JOIN r USING (event_date, user_id))
SELECT event_date, 'os' AS dimension, coalesce(os, 'missing_value') AS dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM ud GROUP BY 1, 3
UNION ALL
SELECT event_date, 'gender' AS dimension, coalesce(gender, 'missing_value') AS dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM ud GROUP BY 1, 3
UNION ALL
SELECT event_date, 'age' AS dimension, coalesce(age, 'missing_value') AS dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM ud GROUP BY 1, 3
