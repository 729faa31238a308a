WITH msg AS (
    SELECT timezone('UTC', time) AS t, user_id, receiver_id,
           timezone('UTC', received_at) AS r
    FROM message_actions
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
)
SELECT * FROM mu
