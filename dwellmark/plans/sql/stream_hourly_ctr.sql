SELECT date_trunc('hour', event_ts) AS hour_start, referrer, @count_of('impression') AS impressions,
    @count_of('click') AS clicks, @rate(clicks, impressions) AS ctr
FROM fact_user_events
WHERE event_type IN ('impression', 'click')
GROUP BY hour_start, referrer
