WITH pooled AS (
    FROM (FROM fact_user_events UNION ALL FROM incident_events) WHERE session_id <> 'unknown_session'
), views AS (
    SELECT DISTINCT user_id, session_id, content_id, event_ts FROM pooled
    WHERE event_type IN ('click', 'view_start', 'view_end') AND content_id IS NOT NULL
), spans AS (
    SELECT user_id, session_id, count(DISTINCT later.content_id) AS contents
    FROM views AS opening JOIN views AS later USING (user_id, session_id)
    WHERE later.event_ts BETWEEN opening.event_ts AND opening.event_ts + INTERVAL 60 SECONDS
    GROUP BY user_id, session_id, opening.event_ts
)
SELECT user_id, session_id, count(*) AS events, coalesce(max(peak), 0) AS peak_contents,
    peak_contents >= 10 AS automated
FROM pooled
LEFT JOIN (SELECT user_id, session_id, max(contents) AS peak FROM spans GROUP BY ALL) USING (user_id, session_id)
GROUP BY user_id, session_id
