WITH feed AS (
    SELECT timezone('UTC', time) AS time, user_id, CAST(NULL AS BIGINT) AS receiver_id,
           translate(trim(action, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS action,
           trim(os, ' ') AS name, gender, nullif(age, 0) AS age, timezone('UTC', received_at) AS received_at
    FROM feed_actions
),
events AS (
    SELECT 'feed' AS source, time, user_id, receiver_id, action,
           CASE WHEN regexp_full_match(name, '(?i)android') THEN 'Android' WHEN regexp_full_match(name, '(?i)ios') THEN 'iOS' ELSE name END AS os,
           gender, age, received_at
    FROM feed
    UNION ALL
    SELECT 'messages', timezone('UTC', time), user_id, receiver_id, NULL, NULL, NULL, NULL, timezone('UTC', received_at)
    FROM message_actions
)
SELECT source, time, user_id, receiver_id, action, os, gender, age, min(received_at) AS received_at, count(*) AS deliveries
FROM events
GROUP BY source, time, user_id, receiver_id, action, os, gender, age
HAVING min(received_at) >= time
