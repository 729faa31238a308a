WITH stored AS (
    SELECT event_date, dimension, dimension_value, views, likes,
           messages_received, messages_sent, users_received, users_sent
    FROM summarized_metrics
),
copies AS (
    SELECT event_date, count(*) AS n
    FROM stored
    GROUP BY event_date, dimension, dimension_value, views, likes, messages_received,
             messages_sent, users_received, users_sent
),
per_dimension AS (
    SELECT event_date, dimension,
           sum(views) AS v, sum(likes) AS l, sum(messages_received) AS mr,
           sum(messages_sent) AS ms, sum(users_received) AS ur, sum(users_sent) AS us
    FROM stored
    WHERE dimension IN ('os', 'gender', 'age')
    GROUP BY 1, 2
),
agreement AS (
    SELECT event_date,
           count(*) = 3 AND min(v) = max(v) AND min(l) = max(l) AND min(mr) = max(mr)
           AND min(ms) = max(ms) AND min(ur) = max(ur) AND min(us) = max(us) AS dimensions_agree
    FROM per_dimension
    GROUP BY 1
),
per_day AS (
    SELECT event_date, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS repeated_rows
    FROM copies
    GROUP BY 1
)
SELECT p.event_date, p.rows, p.repeated_rows, coalesce(a.dimensions_agree, false) AS dimensions_agree
FROM per_day p
LEFT JOIN agreement a ON a.event_date = p.event_date
