-- uses: user_activity_deciles
WITH days AS (SELECT DISTINCT user_id, event_date FROM fact_events),
base AS (
    SELECT user_id, NOT EXISTS (
        SELECT 1 FROM days later
        WHERE later.user_id = days.user_id AND later.event_date - days.event_date BETWEEN 1 AND 7
    ) AS churned
    FROM days
    WHERE event_date <= DATE '2026-03-24'
)
SELECT activity_decile, acquisition_channel, count(DISTINCT user_id) AS users, count(*) AS base_days,
    count(*) FILTER (churned) AS churned_days, @rate(churned_days, base_days) AS churn_rate_7d
FROM base JOIN user_activity_deciles USING (user_id)
GROUP BY activity_decile, acquisition_channel
