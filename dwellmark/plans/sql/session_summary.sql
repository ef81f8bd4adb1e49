SELECT user_id, session_id, min(event_ts) AS started_at, max(event_ts) AS ended_at,
    first(referrer ORDER BY event_ts, event_id) AS entry_referrer,
    first(device_type ORDER BY event_ts, event_id) AS device_type,
    count(*) AS events, count(DISTINCT content_id) AS contents,
    @count_of('impression') AS impressions, @count_of('click') AS clicks, @engagements() AS engagements,
    coalesce(sum(dwell_seconds) FILTER (event_type = 'view_end'), 0)::BIGINT AS dwell_seconds
FROM fact_user_events
WHERE session_id <> 'unknown_session'
GROUP BY user_id, session_id
