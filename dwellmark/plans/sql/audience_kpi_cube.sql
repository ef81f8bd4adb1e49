SELECT * EXCLUDE (dwell, dwells), @rate(clicks, impressions) AS ctr, @mean(dwell, dwells) AS avg_dwell_seconds
FROM (
    SELECT age_group, gender, region, acquisition_channel, count(DISTINCT user_id) AS users,
        @count_of('impression') AS impressions, @count_of('click') AS clicks,
        sum(dwell_seconds) FILTER (event_type = 'view_end') AS dwell,
        count(*) FILTER (event_type = 'view_end' AND dwell_seconds <> 0) AS dwells
    FROM fact_user_events
    JOIN (
        SELECT user_id, coalesce(COLUMNS(['age_group', 'gender', 'region', 'acquisition_channel']), 'unknown')
        FROM dim_users
    ) USING (user_id)
    GROUP BY CUBE (age_group, gender, region, acquisition_channel)
    HAVING count(*) > 0
)
