WITH paused AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE AS after_pause
    FROM fact_user_events
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit FROM paused
)
SELECT user_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS events, @count_of('click') AS clicks
FROM numbered
GROUP BY user_id, visit
