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
fu AS (
    SELECT user_id, CAST(t AS DATE) AS event_date, os, gender, age,
           CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
           CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
    FROM feed
    GROUP BY 1, 2, 3, 4, 5
),
sent AS (
    SELECT user_id, CAST(t AS DATE) AS event_date,
           CAST(count(*) AS BIGINT) AS messages_sent,
           CAST(count(DISTINCT receiver_id) AS BIGINT) AS users_sent
    FROM msg
    GROUP BY 1, 2
),
recv AS (
    SELECT receiver_id AS user_id, CAST(t AS DATE) AS event_date,
           CAST(count(*) AS BIGINT) AS messages_received,
           CAST(count(DISTINCT user_id) AS BIGINT) AS users_received
    FROM msg
    WHERE receiver_id IS NOT NULL
    GROUP BY 1, 2
),
mu AS (
    SELECT coalesce(s.user_id, r.user_id) AS user_id,
           coalesce(s.event_date, r.event_date) AS event_date,
           coalesce(r.messages_received, 0) AS messages_received,
           coalesce(s.messages_sent, 0) AS messages_sent,
           coalesce(r.users_received, 0) AS users_received,
           coalesce(s.users_sent, 0) AS users_sent
    FROM sent s
    FULL JOIN recv r ON s.user_id = r.user_id AND s.event_date = r.event_date
),
wide AS (
    SELECT f.user_id, f.event_date, f.os, f.gender, f.age, f.views, f.likes,
           coalesce(m.messages_received, 0) AS messages_received,
           CASE WHEN coalesce(m.messages_received, 0) > 0 THEN m.messages_sent ELSE 0 END AS messages_sent,
           coalesce(m.users_received, 0) AS users_received,
           CASE WHEN coalesce(m.messages_received, 0) > 0 THEN m.users_sent ELSE 0 END AS users_sent
    FROM fu f
    LEFT JOIN mu m ON f.user_id = m.user_id AND f.event_date = m.event_date
)
SELECT * FROM wide
