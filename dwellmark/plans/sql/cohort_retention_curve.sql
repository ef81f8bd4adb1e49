-- uses: user_days, cohort_d1_retention
SELECT cohort_week, event_date - first_date AS day_offset, cohort_size, count(*) AS retained_users,
    @rate(retained_users, cohort_size) AS retention
FROM user_days JOIN dim_users USING (user_id) JOIN cohort_d1_retention ON cohort_week = date_trunc('week', signup_at)
GROUP BY cohort_week, day_offset, cohort_size
