SELECT event_id, event_date, EXISTS (
    SELECT 1 FROM fact_user_events click
    WHERE click.event_type = 'click' AND click.user_id = shown.user_id AND click.session_id = shown.session_id
        AND click.content_id = shown.content_id
        AND click.event_ts BETWEEN shown.event_ts AND shown.event_ts + INTERVAL 30 MINUTE
) AS clicked
FROM fact_user_events shown
WHERE event_type = 'impression' AND content_id IS NOT NULL
