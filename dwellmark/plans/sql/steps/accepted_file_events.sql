-- uses: csv_records, read_event_csv, validate_event_files
SELECT file_id, line_no, @time(record.event_ts) AS event_ts, @time(record.event_ts)::DATE AS event_date,
    @number(user_id) AS user_id, session_id, @number(content_id) AS content_id, event_type,
    coalesce(@number(dwell_seconds), 0)::INT AS dwell_seconds, device_type, referrer,
    if(list_contains(names, 'metadata'), metadata, '{}') AS metadata
FROM read_event_csv record JOIN csv_records USING (file_id, line_no) JOIN validate_event_files USING (file_id)
WHERE accepted
