WITH acts AS (
    SELECT user_id, timezone('UTC', time) AS t, action FROM feed_actions WHERE user_id IS NOT NULL
),
marked AS (
    SELECT *, coalesce(t - lag(t) OVER w > INTERVAL '30 minutes', true) AS begins
    FROM acts WINDOW w AS (PARTITION BY user_id ORDER BY t)
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS actions,
       count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
FROM numbered GROUP BY user_id, session
