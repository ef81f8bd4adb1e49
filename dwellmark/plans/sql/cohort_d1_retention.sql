-- uses: user_days
SELECT date_trunc('week', signup_at)::DATE AS cohort_week, count(DISTINCT user_id) AS cohort_size,
    count(*) FILTER (event_date = first_date + 1) AS d1_retained, @rate(d1_retained, cohort_size) AS d1_retention
FROM user_days JOIN dim_users USING (user_id)
GROUP BY cohort_week
ORDER BY cohort_week
