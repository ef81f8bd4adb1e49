SELECT event_date, count(DISTINCT user_id) AS dau FROM fact_user_events GROUP BY ALL ORDER BY event_date
