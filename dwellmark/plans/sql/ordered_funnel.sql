WITH journeys AS (
    SELECT min(event_ts) FILTER (event_type = 'impression') AS shown,
        list(event_ts) FILTER (event_type = 'click') AS clicks,
        list(event_ts) FILTER (event_type = 'view_start') AS starts,
        list(event_ts) FILTER (event_type = 'view_end') AS ends
    FROM fact_user_events
    WHERE session_id <> 'unknown_session' AND content_id IS NOT NULL
    GROUP BY user_id, session_id, content_id
), with_click AS (
    SELECT *, list_min(list_filter(clicks, lambda t: t >= shown)) AS clicked_at FROM journeys WHERE shown IS NOT NULL
), with_start AS (
    SELECT *, list_min(list_filter(starts, lambda t: t >= clicked_at)) AS started_at FROM with_click
), with_end AS (
    SELECT *, list_min(list_filter(ends, lambda t: t >= started_at)) AS ended_at FROM with_start
)
SELECT shown::DATE AS event_date, count(*) AS journeys, count(clicked_at) AS clicked, count(started_at) AS started,
    count(ended_at) AS completed, @rate(completed, journeys) AS conversion_rate
FROM with_end
GROUP BY event_date
ORDER BY event_date
