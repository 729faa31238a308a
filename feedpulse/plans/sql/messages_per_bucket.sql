WITH msg AS (
    SELECT timezone('UTC', time) AS t, user_id, receiver_id,
           timezone('UTC', received_at) AS r
    FROM message_actions
),
mb AS (
    SELECT time_bucket(INTERVAL '15 minutes', t) AS ts, CAST(count(*) AS BIGINT) AS messages
    FROM msg
    GROUP BY 1
)
SELECT ts, messages FROM mb
