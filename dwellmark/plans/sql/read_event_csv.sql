-- uses: csv_records
SELECT file_id, line_no,
    fields[list_position(names, 'event_ts')] AS event_ts,
    fields[list_position(names, 'user_id')] AS user_id,
    fields[list_position(names, 'session_id')] AS session_id,
    fields[list_position(names, 'content_id')] AS content_id,
    fields[list_position(names, 'event_type')] AS event_type,
    fields[list_position(names, 'dwell_seconds')] AS dwell_seconds,
    fields[list_position(names, 'device_type')] AS device_type,
    fields[list_position(names, 'referrer')] AS referrer,
    fields[list_position(names, 'metadata')] AS metadata,
    malformed
FROM csv_records
