SELECT event_date, @mean(dwell, dwells) AS avg_dwell_seconds
FROM (
    SELECT event_date, sum(dwell_seconds) AS dwell, count(nullif(dwell_seconds, 0)) AS dwells
    FROM fact_user_events WHERE event_type = 'view_end' GROUP BY ALL
)
ORDER BY event_date
