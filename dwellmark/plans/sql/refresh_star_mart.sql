-- uses: build_star_mart
SELECT *,
    if((stat_date, content_sk) IN (SELECT (event_date, content_sk) FROM fact_events WHERE created_at < '2026-03-25'),
        TIMESTAMP '2026-03-25', TIMESTAMP '2026-04-02') AS created_at,
    if(stat_date IN (SELECT event_date FROM fact_events WHERE fact_events.created_at >= '2026-03-25'),
        TIMESTAMP '2026-04-02', TIMESTAMP '2026-03-25') AS updated_at
FROM build_star_mart
