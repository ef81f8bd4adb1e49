SELECT content_type, @mean(dwell, dwells) AS avg_dwell_seconds
FROM (
    SELECT content_type, sum(dwell_seconds) AS dwell, count(nullif(dwell_seconds, 0)) AS dwells
    FROM fact_user_events JOIN dim_contents USING (content_id) WHERE event_type = 'view_end' GROUP BY ALL
)
ORDER BY avg_dwell_seconds DESC NULLS FIRST, content_type
