WITH stored AS (
    SELECT event_date, dimension, dimension_value, views, likes,
           messages_received, messages_sent, users_received, users_sent
    FROM summarized_metrics
),
totals AS (
    SELECT event_date,
           CAST(sum(messages_received) AS BIGINT) AS messages_received,
           CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
           CAST(sum(users_received) AS BIGINT) AS users_received,
           CAST(sum(users_sent) AS BIGINT) AS users_sent
    FROM stored
    GROUP BY 1
)
SELECT *, CAST(users_sent AS DOUBLE) / NULLIF(users_received, 0) AS srr FROM totals
