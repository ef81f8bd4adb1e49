SELECT content_id, content_title, content_category, sum(@funnel_weight(event_type)) AS ranking_score
FROM fact_user_events JOIN dim_contents USING (content_id)
WHERE event_date >= DATE '2026-03-25'
GROUP BY ALL
ORDER BY ranking_score DESC, content_id
LIMIT 20
