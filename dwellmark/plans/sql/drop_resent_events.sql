SELECT *, count(*) OVER alike AS copies
FROM fact_user_events
WINDOW alike AS (
    PARTITION BY event_ts, event_date, user_id, session_id, content_id, event_type, dwell_seconds, device_type,
        referrer, metadata
)
QUALIFY event_id = min(event_id) OVER alike
