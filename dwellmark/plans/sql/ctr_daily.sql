SELECT event_date, @count_of('impression') AS impressions, @count_of('click') AS clicks,
    @rate(clicks, impressions) AS ctr
FROM fact_user_events
GROUP BY event_date
ORDER BY event_date
