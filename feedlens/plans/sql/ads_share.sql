-- Ads share per day and product tag.
WITH pud AS (
  WITH f AS (
    SELECT CAST(time AS DATE) AS day, user_id,
           count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
           max(age) AS f_age, max(gender) AS f_gender, max(os) AS f_os, max(source) AS f_source
    FROM feed_actions
    WHERE time >= TIMESTAMPTZ '2025-04-04 00:00:00+00' AND time < TIMESTAMPTZ '2025-05-04 00:00:00+00'
    GROUP BY 1, 2),
  m AS (
    SELECT CAST(time AS DATE) AS day, user_id, count(*) AS messages_sent,
           max(age) AS m_age, max(gender) AS m_gender, max(os) AS m_os, max(source) AS m_source
    FROM message_actions
    WHERE time >= TIMESTAMPTZ '2025-04-04 00:00:00+00' AND time < TIMESTAMPTZ '2025-05-04 00:00:00+00'
    GROUP BY 1, 2),
  j AS (
    SELECT coalesce(f.day, m.day) AS day, coalesce(f.user_id, m.user_id) AS user_id,
           views, likes, messages_sent, f_age, f_gender, f_os, f_source, m_age, m_gender, m_os, m_source
    FROM f FULL JOIN m ON f.day = m.day AND f.user_id = m.user_id)
  SELECT day, user_id, 'feed' AS product, f_age AS age, f_gender AS gender, f_os AS os, f_source AS source,
         CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
         CAST(coalesce(messages_sent, 0) AS BIGINT) AS messages_sent
  FROM j WHERE views IS NOT NULL
  UNION ALL
  SELECT day, user_id, 'message', m_age, m_gender, m_os, m_source,
         CAST(coalesce(views, 0) AS BIGINT), CAST(coalesce(likes, 0) AS BIGINT), CAST(messages_sent AS BIGINT)
  FROM j WHERE messages_sent IS NOT NULL
  UNION ALL
  SELECT day, user_id, 'shared', f_age, f_gender, f_os, f_source,
         CAST(views AS BIGINT), CAST(likes AS BIGINT), CAST(messages_sent AS BIGINT)
  FROM j WHERE views IS NOT NULL AND messages_sent IS NOT NULL)
SELECT day, product, CAST(count(*) FILTER (WHERE source = 'ads') AS BIGINT) AS ads,
       CAST(count(*) FILTER (WHERE source = 'organic') AS BIGINT) AS organic,
       CASE WHEN count(*) FILTER (WHERE source = 'ads') > 0 AND count(*) FILTER (WHERE source = 'organic') > 0
            THEN 100.0 * count(*) FILTER (WHERE source = 'ads') / (count(*) FILTER (WHERE source IN ('ads', 'organic'))) END AS ads_pct
FROM pud GROUP BY 1, 2
