WITH feed AS (
    SELECT timezone('UTC', time) AS t, user_id, action, os, gender, age,
           timezone('UTC', received_at) AS r
    FROM feed_actions
),
stored AS (
    SELECT event_date, dimension, dimension_value, views, likes,
           messages_received, messages_sent, users_received, users_sent
    FROM summarized_metrics
),
kpis AS (
    SELECT CAST(t AS DATE) AS date,
           CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
           CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
           CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
               / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
           CAST(count(DISTINCT user_id) AS BIGINT) AS dau
    FROM feed
    GROUP BY 1
),
totals AS (
    SELECT event_date,
           CAST(sum(messages_received) AS BIGINT) AS messages_received,
           CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
           CAST(sum(users_received) AS BIGINT) AS users_received,
           CAST(sum(users_sent) AS BIGINT) AS users_sent
    FROM stored
    WHERE event_date BETWEEN DATE '2025-10-29' AND DATE '2025-11-04'
    GROUP BY 1
)
SELECT l.event_date AS report_date, k.dau, l.users_sent, l.users_received,
       CASE WHEN k.dau IS NULL OR k.dau = 0 THEN NULL ELSE CAST((l.users_sent * 20000 + k.dau) // (2 * k.dau) AS DOUBLE) / 100 END AS users_sent_pct,
       CASE WHEN k.dau IS NULL OR k.dau = 0 THEN NULL ELSE CAST((l.users_received * 20000 + k.dau) // (2 * k.dau) AS DOUBLE) / 100 END AS users_received_pct,
       CASE WHEN l.users_received IS NULL OR l.users_received = 0 THEN NULL ELSE CAST((l.users_sent * 20000 + l.users_received) // (2 * l.users_received) AS DOUBLE) / 100 END AS srr_pct
FROM (SELECT * FROM totals ORDER BY event_date DESC LIMIT 1) l
LEFT JOIN kpis k ON k.date = l.event_date
