WITH days AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS day
    FROM feed_actions
    WHERE user_id IS NOT NULL
),
firsts AS (
    SELECT user_id, min(day) AS cohort_date FROM days GROUP BY user_id
),
cohorts AS (
    SELECT cohort_date, count(*) AS cohort_users FROM firsts GROUP BY cohort_date
)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS day_number, cohort_users,
       count(*) AS active_users, count(*) / CAST(cohort_users AS DOUBLE) AS retention
FROM days JOIN firsts USING (user_id) JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, day, cohort_users
