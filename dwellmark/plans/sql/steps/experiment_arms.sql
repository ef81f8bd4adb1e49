WITH tags AS (
    SELECT metadata, member.type AS kind, member.value ->> '$' AS variant
    FROM (SELECT DISTINCT metadata FROM fact_user_events WHERE json_type(metadata) = 'OBJECT'),
        json_each(metadata) member
    WHERE member.key = 'variant'
    QUALIFY member.id = max(member.id) OVER (PARTITION BY metadata)
), joined AS (
    SELECT user_id, variant, event_ts AS joined_at FROM fact_user_events JOIN tags USING (metadata)
    WHERE event_type = 'impression' AND kind = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id) = 1
), totals AS (
    SELECT variant, @count_of('impression') AS impressions, @count_of('click') AS clicks, @engagements() AS engaged,
        coalesce(sum(dwell_seconds) FILTER (event_type = 'view_end'), 0) AS dwell,
        count(*) FILTER (event_type = 'view_end' AND dwell_seconds <> 0) AS dwells
    FROM fact_user_events JOIN joined USING (user_id) WHERE event_ts >= joined_at GROUP BY variant, user_id
), parts AS (
    SELECT *, sum(x) OVER arm / nullif(sum(y) OVER arm, 0) AS value
    FROM (
        SELECT variant, 'ctr' AS metric, clicks AS x, impressions AS y FROM totals
        UNION ALL SELECT variant, 'engagement_rate', engaged, clicks FROM totals
        UNION ALL SELECT variant, 'avg_dwell_seconds', dwell, dwells FROM totals
    )
    WINDOW arm AS (PARTITION BY variant, metric)
), arms AS (
    SELECT variant, metric, count(*) AS users, value,
        sqrt(sum((x - value * y) ^ 2) * count(*) / nullif(count(*) - 1, 0)) / nullif(sum(y), 0) AS std_error
    FROM parts GROUP BY variant, metric, value
)
SELECT a.*, a.value - c.value AS difference,
    (a.value - c.value) / nullif(sqrt(a.std_error ^ 2 + c.std_error ^ 2), 0) AS z_score
FROM arms a LEFT JOIN arms c ON c.metric = a.metric AND c.variant = 'a' AND a.variant <> 'a'
