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
),
lng AS (
    SELECT 'users_feed' AS metric, ts, CAST(users_feed AS DOUBLE) AS value FROM bm
    UNION ALL SELECT 'views', ts, CAST(views AS DOUBLE) FROM bm
    UNION ALL SELECT 'likes', ts, CAST(likes AS DOUBLE) FROM bm
    UNION ALL SELECT 'ctr', ts, ctr FROM bm
    UNION ALL SELECT 'messages', ts, CAST(messages AS DOUBLE) FROM bm
),
q3 AS (
    SELECT 3 AS n, metric, ts, value, a,
           CASE WHEN count(value) OVER w = 3 THEN quantile_cont(value, 0.25) OVER w END AS q25,
           CASE WHEN count(value) OVER w = 3 THEN quantile_cont(value, 0.75) OVER w END AS q75
    FROM lng, unnest([2, 3, 4, 5, 6]) AS grid(a)
    WINDOW w AS (PARTITION BY metric, a ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
),
b3 AS (
    SELECT n, metric, a, value, avg(q25 - a * (q75 - q25)) OVER s AS low, avg(q75 + a * (q75 - q25)) OVER s AS up
    FROM q3 WINDOW s AS (PARTITION BY metric, a ORDER BY ts ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
),
q5 AS (
    SELECT 5 AS n, metric, ts, value, a,
           CASE WHEN count(value) OVER w = 5 THEN quantile_cont(value, 0.25) OVER w END AS q25,
           CASE WHEN count(value) OVER w = 5 THEN quantile_cont(value, 0.75) OVER w END AS q75
    FROM lng, unnest([2, 3, 4, 5, 6]) AS grid(a)
    WINDOW w AS (PARTITION BY metric, a ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
b5 AS (
    SELECT n, metric, a, value, avg(q25 - a * (q75 - q25)) OVER s AS low, avg(q75 + a * (q75 - q25)) OVER s AS up
    FROM q5 WINDOW s AS (PARTITION BY metric, a ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
q7 AS (
    SELECT 7 AS n, metric, ts, value, a,
           CASE WHEN count(value) OVER w = 7 THEN quantile_cont(value, 0.25) OVER w END AS q25,
           CASE WHEN count(value) OVER w = 7 THEN quantile_cont(value, 0.75) OVER w END AS q75
    FROM lng, unnest([2, 3, 4, 5, 6]) AS grid(a)
    WINDOW w AS (PARTITION BY metric, a ORDER BY ts ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
b7 AS (
    SELECT n, metric, a, value, avg(q25 - a * (q75 - q25)) OVER s AS low, avg(q75 + a * (q75 - q25)) OVER s AS up
    FROM q7 WINDOW s AS (PARTITION BY metric, a ORDER BY ts ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
),
q9 AS (
    SELECT 9 AS n, metric, ts, value, a,
           CASE WHEN count(value) OVER w = 9 THEN quantile_cont(value, 0.25) OVER w END AS q25,
           CASE WHEN count(value) OVER w = 9 THEN quantile_cont(value, 0.75) OVER w END AS q75
    FROM lng, unnest([2, 3, 4, 5, 6]) AS grid(a)
    WINDOW w AS (PARTITION BY metric, a ORDER BY ts ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)
),
b9 AS (
    SELECT n, metric, a, value, avg(q25 - a * (q75 - q25)) OVER s AS low, avg(q75 + a * (q75 - q25)) OVER s AS up
    FROM q9 WINDOW s AS (PARTITION BY metric, a ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
counted AS (
    SELECT metric, a, n, count(*) FILTER (WHERE value IS NOT NULL AND low IS NOT NULL) AS buckets,
           count(*) FILTER (WHERE round(value, 9) > round(up, 9)) AS spikes,
           count(*) FILTER (WHERE round(value, 9) < round(low, 9)) AS drops
    FROM (FROM b3 UNION ALL FROM b5 UNION ALL FROM b7 UNION ALL FROM b9) GROUP BY ALL
)
SELECT metric, a, n, buckets, spikes + drops AS alerts, spikes, drops, (spikes + drops) / NULLIF(buckets, 0) AS alert_rate
FROM counted
