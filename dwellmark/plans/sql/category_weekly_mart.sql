SELECT * EXCLUDE (engagements, dwell, dwells),
    coalesce(@mean(dwell, dwells), 0) AS avg_dwell_seconds,
    coalesce(@rate(clicks, impressions), 0) AS ctr,
    coalesce(@rate(engagements, clicks), 0) AS engagement_rate
FROM (
    SELECT date_trunc('week', event_date)::DATE AS week_start, content_category,
        @count_of('impression') AS impressions, @count_of('click') AS clicks,
        count(DISTINCT user_id) FILTER (@is_view()) AS unique_viewers,
        @count_of('like') AS likes, @count_of('comment') AS comments, @count_of('share') AS shares,
        @engagements() AS engagements, sum(dwell_seconds) AS dwell, count(nullif(dwell_seconds, 0)) AS dwells
    FROM fact_user_events JOIN dim_contents USING (content_id)
    GROUP BY week_start, ROLLUP (content_category)
)
