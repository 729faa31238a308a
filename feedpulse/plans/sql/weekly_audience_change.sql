WITH acts AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, user_id FROM feed_actions GROUP BY ALL),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM acts),
calendar AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL '1 day')) AS DATE) AS date, lo FROM span),
seen AS (
    SELECT date, user_id, bool_or(day > date - 7) AS now, bool_or(day <= date - 7) AS before
    FROM calendar JOIN acts ON day BETWEEN date - 13 AND date
    WHERE user_id IS NOT NULL GROUP BY ALL
),
counted AS (
    SELECT date, count(*) FILTER (WHERE now) AS wau, count(*) FILTER (WHERE now AND NOT before) AS gained,
           count(*) FILTER (WHERE now AND before) AS kept, count(*) FILTER (WHERE NOT now) AS lost
    FROM seen GROUP BY date
)
SELECT date, CASE WHEN date - lo >= 6 THEN coalesce(wau, 0) END AS wau, CASE WHEN date - lo >= 13 THEN coalesce(gained, 0) END AS gained,
       CASE WHEN date - lo >= 13 THEN coalesce(kept, 0) END AS kept, CASE WHEN date - lo >= 13 THEN coalesce(lost, 0) END AS lost
FROM calendar LEFT JOIN counted USING (date)
