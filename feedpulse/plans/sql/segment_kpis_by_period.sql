WITH week AS (
    SELECT *, CAST(timezone('UTC', time) AS DATE) AS day
    FROM feed_actions
    WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-11-24' AND DATE '2025-11-30'
),
periods AS (
    SELECT 'week' AS period, * FROM week
    UNION ALL SELECT 'yesterday', * FROM week WHERE day = DATE '2025-11-30'
),
segments AS (
    SELECT period, 'all' AS dimension, 'all' AS dimension_value, user_id, action FROM periods
    UNION ALL SELECT period, 'os', coalesce(os, 'unknown'), user_id, action FROM periods
    UNION ALL SELECT period, 'gender', coalesce(CAST(gender AS VARCHAR), 'unknown'), user_id, action FROM periods
    UNION ALL SELECT period, 'age', coalesce(CAST(age AS VARCHAR), 'unknown'), user_id, action FROM periods
)
SELECT period, dimension, dimension_value, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM segments
GROUP BY period, dimension, dimension_value
