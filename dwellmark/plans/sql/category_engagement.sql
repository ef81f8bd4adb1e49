SELECT content_category, @engagements() AS engagements, @count_of('click') AS clicks,
    @rate(engagements, clicks) AS engagement_rate
FROM fact_user_events JOIN dim_contents USING (content_id)
GROUP BY content_category
ORDER BY engagement_rate DESC NULLS LAST, content_category
