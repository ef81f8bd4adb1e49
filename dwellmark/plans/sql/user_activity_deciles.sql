SELECT *, ntile(10) OVER (ORDER BY avg_events_per_active_day DESC, total_events DESC, user_id) AS activity_decile
FROM (
    SELECT user_id, coalesce(any_value(region), 'unknown') AS region,
        coalesce(any_value(acquisition_channel), 'unknown') AS acquisition_channel,
        count(DISTINCT event_date) AS active_days, count(*) AS total_events,
        @mean(total_events, active_days) AS avg_events_per_active_day
    FROM fact_events JOIN dim_users USING (user_id)
    GROUP BY user_id
)
