-- uses: clean_events
SELECT load_ts, event_id, event_date, user_id, content_id, event_type, user_sk, content_sk, event_type_sk
FROM clean_events
JOIN dim_users USING (user_id)
JOIN dim_contents USING (content_id)
JOIN dim_event_types ON event_type = event_type_code
