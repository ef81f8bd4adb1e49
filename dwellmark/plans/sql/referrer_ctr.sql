SELECT referrer, @count_of('impression') AS impressions, @count_of('click') AS clicks, @rate(clicks, impressions) AS ctr
FROM fact_user_events
GROUP BY referrer
ORDER BY ctr DESC NULLS LAST, referrer NULLS LAST
