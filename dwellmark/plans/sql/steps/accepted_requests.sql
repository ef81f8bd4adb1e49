WITH objects AS (
    SELECT request_id, CASE WHEN @is_json(body) THEN body ELSE 'null' END AS body FROM live_requests
), members AS (
    SELECT request_id, body, body ->> 'event_ts' AS sent_time, coalesce(body ->> 'metadata', '{}') AS metadata,
        list_transform(
            [body ->> 'user_id', body ->> 'content_id',
                if(json_exists(body, 'dwell_seconds'), body ->> 'dwell_seconds', '0')],
            lambda n: CASE WHEN regexp_full_match(n, ' *[+-]?\d+(\.0+)? *') THEN @number(n) END
        ) AS numbers
    FROM objects
    WHERE json_type(body) = 'OBJECT'
        AND json_type(body, ['event_ts', 'session_id', 'event_type']) = ['VARCHAR', 'VARCHAR', 'VARCHAR']
        AND list_has_all(['VARCHAR'], json_type(body, ['device_type', 'referrer', 'metadata']))
)
SELECT request_id, @time(sent_time) AS event_ts, event_ts::DATE AS event_date, numbers[1] AS user_id,
    body ->> 'session_id' AS session_id, numbers[2] AS content_id, body ->> 'event_type' AS event_type,
    TRY_CAST(numbers[3] AS INT) AS dwell_seconds, coalesce(body ->> 'device_type', 'mobile') AS device_type,
    coalesce(body ->> 'referrer', 'home') AS referrer, metadata
FROM members
WHERE event_ts IS NOT NULL AND dwell_seconds IS NOT NULL AND @is_json(metadata)
    AND numbers[1] IN (SELECT user_id FROM dim_users) AND numbers[2] IN (SELECT content_id FROM dim_contents)
