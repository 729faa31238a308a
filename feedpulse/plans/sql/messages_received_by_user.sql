WITH msg AS (
    SELECT timezone('UTC', time) AS t, user_id, receiver_id,
           timezone('UTC', received_at) AS r
    FROM message_actions
),
recv AS (
    SELECT receiver_id AS user_id, CAST(t AS DATE) AS event_date,
           CAST(count(*) AS BIGINT) AS messages_received,
           CAST(count(DISTINCT user_id) AS BIGINT) AS users_received
    FROM msg
    WHERE receiver_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT * FROM recv
