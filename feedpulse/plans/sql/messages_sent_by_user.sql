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
)
SELECT * FROM sent
