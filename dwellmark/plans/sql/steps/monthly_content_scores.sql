SELECT content_category, content_id, content_title, @count_of('click') AS clicks,
    @count_of('view_end') AS views_completed,
    @engagements() AS engagements, sum(@funnel_weight(event_type)) AS popularity_score
FROM fact_user_events JOIN dim_contents USING (content_id)
WHERE event_date >= DATE '2026-03-02'
GROUP BY ALL
