-- uses: canonical_event_ids, repair_metadata
SELECT line_no, load_ts, ids.event_id, @time(raw.event_ts) AS event_ts, @time(raw.event_ts)::DATE AS event_date,
    @number(user_id) AS user_id,
    coalesce(@present(session_id), 'unknown_session') AS session_id,
    @number(content_id) AS content_id,
    coalesce(@present(event_type), 'view') AS event_type,
    greatest(TRY_CAST(@number(dwell_seconds) AS INT), 0) AS dwell_seconds,
    coalesce(@present(device_type), 'mobile') AS device_type,
    coalesce(@present(referrer), 'unknown') AS referrer,
    repaired.metadata
FROM raw_events raw JOIN canonical_event_ids ids USING (line_no) JOIN repair_metadata repaired USING (line_no)
