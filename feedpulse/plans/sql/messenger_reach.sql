WITH f AS (SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS date, user_id AS person FROM feed_actions),
s AS (SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS date, user_id AS person FROM message_actions),
r AS (SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS date, receiver_id AS person FROM message_actions),
days AS (SELECT date FROM f UNION SELECT date FROM s),
counted AS (
    SELECT date,
           (SELECT count(person) FROM f WHERE f.date = days.date) AS dau,
           (SELECT count(person) FROM s WHERE s.date = days.date) AS senders,
           (SELECT count(person) FROM r WHERE r.date = days.date) AS receivers,
           (SELECT count(*) FROM f JOIN s USING (date, person) WHERE f.date = days.date) AS dau_senders,
           (SELECT count(*) FROM f JOIN r USING (date, person) WHERE f.date = days.date) AS dau_receivers
    FROM days
)
SELECT *, CASE WHEN dau > 0 THEN ((20000 * dau_senders + dau) // (2 * dau)) / 100 END AS sent_pct,
       CASE WHEN dau > 0 THEN ((20000 * dau_receivers + dau) // (2 * dau)) / 100 END AS received_pct
FROM counted
