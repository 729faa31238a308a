WITH feed AS (
    SELECT timezone('UTC', time) AS t, user_id, action, os, gender, age,
           timezone('UTC', received_at) AS r
    FROM feed_actions
),
msg AS (
    SELECT timezone('UTC', time) AS t, user_id, receiver_id,
           timezone('UTC', received_at) AS r
    FROM message_actions
),
fb AS (
    SELECT time_bucket(INTERVAL '15 minutes', t) AS ts, 
           CAST(count(DISTINCT user_id) AS BIGINT) AS users_feed,
           CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'view') AS BIGINT) AS views,
           CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'like') AS BIGINT) AS likes
    FROM feed
    GROUP BY 1
),
mb AS (
    SELECT time_bucket(INTERVAL '15 minutes', t) AS ts, CAST(count(*) AS BIGINT) AS messages
    FROM msg
    GROUP BY 1
),
bm AS (
    SELECT fb.ts, CAST(fb.ts AS DATE) AS date, strftime(fb.ts, '%H:%M') AS hm,
           fb.users_feed, fb.views, fb.likes,
           CAST(fb.likes AS DOUBLE) / NULLIF(fb.views, 0) AS ctr, mb.messages
    FROM fb JOIN mb ON fb.ts = mb.ts
)
SELECT * FROM bm
