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
polls AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-11-03 00:15:00', TIMESTAMP '2025-12-01 00:00:00',
                                  INTERVAL '15 minutes')) AS p
),
fv AS (
    SELECT polls.p, time_bucket(INTERVAL '15 minutes', feed.t) AS ts, feed.user_id, feed.action
    FROM feed JOIN polls
      ON feed.r < polls.p AND feed.t < polls.p
     AND feed.t >= CAST(CAST(polls.p AS DATE) - 1 AS TIMESTAMP)
),
mv AS (
    SELECT polls.p, time_bucket(INTERVAL '15 minutes', msg.t) AS ts
    FROM msg JOIN polls
      ON msg.r < polls.p AND msg.t < polls.p
     AND msg.t >= CAST(CAST(polls.p AS DATE) - 1 AS TIMESTAMP)
),
rb AS (
    SELECT f.p, f.ts, f.users_feed, f.views, f.likes,
           CAST(f.likes AS DOUBLE) / NULLIF(f.views, 0) AS ctr, m.messages
    FROM (
        SELECT p, ts, CAST(count(DISTINCT user_id) AS BIGINT) AS users_feed,
               CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'view') AS BIGINT) AS views,
               CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'like') AS BIGINT) AS likes
        FROM fv GROUP BY 1, 2
    ) f
    JOIN (SELECT p, ts, CAST(count(*) AS BIGINT) AS messages FROM mv GROUP BY 1, 2) m
      ON f.p = m.p AND f.ts = m.ts
),
lng AS (
    SELECT p, 'users_feed' AS metric, ts, CAST(users_feed AS DOUBLE) AS value FROM rb
    UNION ALL SELECT p, 'views', ts, CAST(views AS DOUBLE) FROM rb
    UNION ALL SELECT p, 'likes', ts, CAST(likes AS DOUBLE) FROM rb
    UNION ALL SELECT p, 'ctr', ts, ctr FROM rb
    UNION ALL SELECT p, 'messages', ts, CAST(messages AS DOUBLE) FROM rb
),
qs AS (
    SELECT p, metric, ts, value,
           CASE WHEN count(value) OVER w = 5 THEN quantile_cont(value, 0.25) OVER w END AS q25,
           CASE WHEN count(value) OVER w = 5 THEN quantile_cont(value, 0.75) OVER w END AS q75
    FROM lng
    WINDOW w AS (PARTITION BY p, metric ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
fences AS (
    SELECT *, q75 - q25 AS iqr, q75 + 4 * (q75 - q25) AS up_raw, q25 - 4 * (q75 - q25) AS low_raw
    FROM qs
),
banded AS (
    SELECT p, metric, ts, value,
           avg(low_raw) OVER s AS low,
           avg(up_raw) OVER s AS up,
           lag(value) OVER (PARTITION BY p, metric ORDER BY ts) AS previous_value
    FROM fences
    WINDOW s AS (PARTITION BY p, metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
judged AS (
    SELECT *,
           abs(1 - value / NULLIF(previous_value, 0)) AS change,
           (value IS NOT NULL AND low IS NOT NULL AND up IS NOT NULL
            AND (round(value, 9) < round(low, 9) OR round(value, 9) > round(up, 9))) AS is_alert
    FROM banded
)
SELECT p AS poll_time, metric, ts, value, low, up, previous_value, change
FROM (SELECT * FROM judged QUALIFY ts = max(ts) OVER (PARTITION BY p, metric))
WHERE is_alert
