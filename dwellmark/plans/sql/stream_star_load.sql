-- uses: typed_raw_events
SELECT event_id, line_no, event_ts, event_date, user_sk, content_sk, session_id, event_type, dwell_seconds, device_type,
    referrer, metadata
FROM typed_raw_events JOIN dim_users USING (user_id) JOIN dim_contents USING (content_id)
WHERE event_ts IS NOT NULL AND event_id NOT IN (SELECT event_id FROM fact_events)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_ts, line_no) = 1
