-- uses: typed_raw_events
SELECT * EXCLUDE (line_no)
FROM typed_raw_events
WHERE event_ts IS NOT NULL AND user_id IS NOT NULL AND content_id IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY load_ts, event_id)
