WITH feed AS (
    SELECT time_bucket(INTERVAL '15 minutes', timezone('UTC', time)) AS ts
    FROM feed_actions
),
msg AS (
    SELECT time_bucket(INTERVAL '15 minutes', timezone('UTC', time)) AS ts
    FROM message_actions
),
f AS (SELECT ts, CAST(count(*) AS BIGINT) AS feed_rows FROM feed GROUP BY 1),
m AS (SELECT ts, CAST(count(*) AS BIGINT) AS messages FROM msg GROUP BY 1)
SELECT coalesce(f.ts, m.ts) AS ts,
       CAST(coalesce(f.ts, m.ts) AS DATE) AS date,
       strftime(coalesce(f.ts, m.ts), '%H:%M') AS hm,
       CASE WHEN m.messages IS NULL THEN 'messages' ELSE 'feed' END AS missing,
       coalesce(f.feed_rows, m.messages) AS rows_present
FROM f FULL JOIN m ON f.ts = m.ts
WHERE f.feed_rows IS NULL OR m.messages IS NULL
