WITH events AS (
    SELECT 'feed' AS source, timezone('UTC', time) AS t, timezone('UTC', received_at) AS r FROM feed_actions
    UNION ALL SELECT 'messages', timezone('UTC', time), timezone('UTC', received_at) FROM message_actions
)
SELECT source, CAST(t AS DATE) AS event_date, wait AS wait_minutes, count(*) AS events,
       count(*) FILTER (WHERE r < time_bucket(INTERVAL '15 minutes', t) + to_minutes(15 + wait)) AS arrived,
       count(*) FILTER (WHERE r < time_bucket(INTERVAL '15 minutes', t) + to_minutes(15 + wait)) / count(*) AS share
FROM events, unnest([0, 15, 60, 240, 1440, 4320]) AS waits(wait)
GROUP BY ALL
