-- uses: star_events
WITH closed AS (SELECT user_id, user_sk FROM dim_users WHERE NOT is_active),
remaining_events AS (SELECT * FROM fact_user_events ANTI JOIN closed USING (user_id)),
remaining_facts AS (
    SELECT * FROM star_events
    WHERE user_id NOT IN (SELECT user_id FROM closed) AND user_sk NOT IN (SELECT user_sk FROM closed)
)
SELECT 'flat' AS warehouse, stat_date, content_id AS content_key, impressions, clicks, unique_viewers AS users,
    likes, comments, shares, avg_dwell_seconds, ctr, engagement_rate
FROM @daily_mart_of(remaining_events)
UNION ALL
SELECT 'star', stat_date, content_sk, impressions, clicks, unique_users,
    likes, comments, shares, avg_dwell_seconds, ctr, engagement_rate
FROM @star_mart_of(remaining_facts)
