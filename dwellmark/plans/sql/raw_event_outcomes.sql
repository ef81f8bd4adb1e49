-- uses: typed_raw_events, clean_users, clean_contents
WITH tested AS (
    SELECT line_no, load_ts, event_id,
        CASE
            WHEN event_ts IS NULL THEN 'bad_time'
            WHEN user_id IS NULL OR content_id IS NULL THEN 'bad_key'
            WHEN line_no > min(line_no) FILTER (event_ts IS NOT NULL AND user_id IS NOT NULL AND content_id IS NOT NULL)
                OVER (PARTITION BY load_ts, event_id) THEN 'repeated_in_load'
            WHEN user_id NOT IN (SELECT user_id FROM dim_users) AND NOT EXISTS (
                SELECT 1 FROM clean_users u WHERE u.user_id = e.user_id AND u.load_ts <= e.load_ts
            ) THEN 'unknown_user'
            WHEN content_id NOT IN (SELECT content_id FROM dim_contents) AND NOT EXISTS (
                SELECT 1 FROM clean_contents c WHERE c.content_id = e.content_id AND c.load_ts <= e.load_ts
            ) THEN 'unknown_content'
            WHEN event_id IN (SELECT event_id FROM fact_events) THEN 'already_stored'
        END AS fault
    FROM typed_raw_events e
)
SELECT line_no, load_ts, event_id,
    coalesce(fault, if(load_ts = min(load_ts) OVER (PARTITION BY event_id, fault), 'inserted',
        'already_stored')) AS outcome
FROM tested
