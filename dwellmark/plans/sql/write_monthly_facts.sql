SELECT date_trunc('month', event_date)::DATE AS event_month, count(*) AS events, count(DISTINCT user_id) AS users,
    min(event_date) AS first_date, max(event_date) AS last_date, sum(dwell_seconds)::BIGINT AS total_dwell_seconds
FROM fact_events
GROUP BY ALL
