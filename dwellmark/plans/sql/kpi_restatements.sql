SELECT * EXCLUDE (total), @rate(clicks, views) AS ctr, @rate(events, total) AS completeness
FROM (
    SELECT event_date, known_on, known_on - event_date AS lag_days,
        count(*) FILTER (created_at::DATE = known_on) AS added_events,
        count(*) FILTER (is_known) AS events, count(DISTINCT user_id) FILTER (is_known) AS dau,
        count(*) FILTER (is_known AND event_type_code = 'view') AS views,
        count(*) FILTER (is_known AND event_type_code = 'click') AS clicks, count(*) AS total
    FROM (
        SELECT f.*, event_type_code, known_on, f.created_at::DATE <= known_on AS is_known
        FROM fact_events f LEFT JOIN dim_event_types USING (event_type_sk)
        JOIN (SELECT DISTINCT event_date, created_at::DATE AS known_on FROM fact_events) USING (event_date)
    )
    GROUP BY event_date, known_on
)
