-- uses: stored_and_live_events
SELECT *, NOT EXISTS (
    SELECT 1 FROM fact_user_events stored
    WHERE stored.event_date = mart.stat_date AND stored.content_id = mart.content_id
) AS is_new
FROM @daily_mart_of(stored_and_live_events) mart
