-- uses: stored_and_live_events
SELECT event_date, count(DISTINCT user_id) AS dau FROM stored_and_live_events
GROUP BY ALL ORDER BY event_date DESC LIMIT 30
