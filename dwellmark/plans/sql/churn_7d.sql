WITH daily AS (
    SELECT base_date, base_users, revisited_users_7d AS retained_users_7d,
        base_users - revisited_users_7d AS churned_users_7d, @rate(churned_users_7d, base_users) AS churn_rate_7d
    FROM @revisits_of(fact_events)
), smoothed AS (
    SELECT *, sum(round(churn_rate_7d * 10000)::BIGINT) OVER recent AS points, count(*) OVER recent * 10000 AS possible
    FROM daily
    WINDOW recent AS (ORDER BY base_date ROWS 6 PRECEDING)
)
SELECT * EXCLUDE (points, possible), @rate(points, possible) AS churn_rate_7d_rolling_avg
FROM smoothed ORDER BY base_date
