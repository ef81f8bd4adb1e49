WITH known AS (SELECT * FROM fact_user_events SEMI JOIN dim_contents USING (content_id)),
charts AS (
    SELECT as_of, content_id, sum(@funnel_weight(event_type)) AS ranking_score,
        row_number() OVER (PARTITION BY as_of ORDER BY ranking_score DESC, content_id) AS place
    FROM (SELECT DISTINCT event_date AS as_of FROM known) JOIN known ON event_date BETWEEN as_of - 6 AND as_of
    GROUP BY as_of, content_id
    QUALIFY place <= 20
)
SELECT today.as_of, today.place, today.content_id, today.ranking_score, yesterday.place AS previous_place
FROM charts today LEFT JOIN charts yesterday ON yesterday.content_id = today.content_id
    AND yesterday.as_of = today.as_of - 1
