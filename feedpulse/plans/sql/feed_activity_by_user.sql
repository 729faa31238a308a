WITH feed AS (
    SELECT timezone('UTC', time) AS t, user_id, action, os, gender, age,
           timezone('UTC', received_at) AS r
    FROM feed_actions
),
fu AS (
    SELECT user_id, CAST(t AS DATE) AS event_date, os, gender, age,
           CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
           CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
    FROM feed
    GROUP BY 1, 2, 3, 4, 5
)
SELECT user_id, event_date, os, gender, age, views, likes FROM fu
