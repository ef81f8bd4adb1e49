WITH windowed AS (
    SELECT content_id, @funnel_weight(event_type) AS weight,
        time_bucket(INTERVAL 6 HOUR, event_ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM fact_user_events
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY sum(weight) DESC, content_id) AS place,
    content_id, sum(weight) AS ranking_score
FROM windowed
WHERE content_id IS NOT NULL AND weight > 0
GROUP BY window_start, content_id
QUALIFY place <= 20
