WITH feed AS (
    SELECT timezone('UTC', time) AS t, user_id, action, os, gender, age,
           timezone('UTC', received_at) AS r
    FROM feed_actions
),
fb AS (
    SELECT time_bucket(INTERVAL '15 minutes', t) AS ts, 
           CAST(count(DISTINCT user_id) AS BIGINT) AS users_feed,
           CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'view') AS BIGINT) AS views,
           CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'like') AS BIGINT) AS likes
    FROM feed
    GROUP BY 1
)
SELECT ts, CAST(ts AS DATE) AS date, strftime(ts, '%H:%M') AS hm, users_feed, views, likes,
       CAST(likes AS DOUBLE) / NULLIF(views, 0) AS ctr
FROM fb
