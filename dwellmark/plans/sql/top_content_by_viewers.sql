SELECT content_id, content_title, content_category, count(DISTINCT user_id) AS uv
FROM fact_user_events JOIN dim_contents USING (content_id)
WHERE event_date >= DATE '2026-03-25' AND @is_view()
GROUP BY ALL
ORDER BY uv DESC, content_id
LIMIT 10
