WITH feed AS (
    SELECT timezone('UTC', time) AS t, user_id, action, os, gender, age,
           timezone('UTC', received_at) AS r
    FROM feed_actions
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
)
SELECT date, dau FROM kpis
