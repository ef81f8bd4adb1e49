SELECT DISTINCT user_id, event_date, first_date
FROM fact_user_events
JOIN (SELECT user_id, min(event_date) AS first_date FROM fact_user_events GROUP BY ALL) USING (user_id)
