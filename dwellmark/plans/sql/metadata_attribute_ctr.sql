WITH members AS (
    SELECT metadata, member.key AS attribute, member.type AS kind, member.value ->> '$' AS value
    FROM (SELECT DISTINCT metadata FROM fact_user_events WHERE json_type(metadata) = 'OBJECT'),
        json_each(metadata) member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY metadata, member.key)
)
SELECT attribute, value, @count_of('impression') AS impressions, @count_of('click') AS clicks,
    count(DISTINCT user_id) AS users, @rate(clicks, impressions) AS ctr
FROM fact_user_events JOIN members USING (metadata)
WHERE event_type IN ('impression', 'click') AND kind = 'VARCHAR'
GROUP BY attribute, value
