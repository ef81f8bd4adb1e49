SELECT flat.event_id AS source_event_id, @uuid5(flat.event_id::VARCHAR) AS event_id, event_ts,
    date_trunc('month', event_date)::DATE AS event_month, user_sk, content_sk, event_type,
    coalesce(event_group, CASE
        WHEN event_type IN ('impression', 'click') THEN 'exposure'
        WHEN event_type IN ('view', 'view_start', 'view_end') THEN 'consumption'
        WHEN event_type IN ('like', 'comment', 'share', 'bookmark') THEN 'engagement'
        ELSE 'other'
    END) AS event_group,
    greatest(dwell_seconds, 0) AS dwell_seconds, coalesce(device_type, 'mobile') AS device_type,
    coalesce(referrer, 'unknown') AS referrer, coalesce(metadata, '{}') AS metadata
FROM fact_user_events flat
JOIN dim_users USING (user_id)
JOIN dim_contents USING (content_id)
LEFT JOIN dim_event_types ON event_type = event_type_code
