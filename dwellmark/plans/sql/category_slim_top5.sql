-- uses: monthly_content_scores
SELECT * EXCLUDE (views_completed)
FROM monthly_content_scores
QUALIFY row_number() OVER (PARTITION BY content_category ORDER BY (popularity_score, clicks) DESC, content_id) <= 5
ORDER BY content_category, (popularity_score, clicks) DESC, content_id
