SELECT content_type, event_date - publish_at::DATE AS age_days, count(DISTINCT content_id) AS contents,
    @count_of('impression') AS impressions, @count_of('click') AS clicks, @rate(clicks, impressions) AS ctr
FROM fact_user_events JOIN dim_contents USING (content_id)
WHERE age_days >= 0
GROUP BY content_type, age_days
