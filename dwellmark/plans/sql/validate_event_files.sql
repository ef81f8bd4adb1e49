-- uses: read_event_csv
WITH judged AS (
    SELECT file_id, line_no,
        CASE
            WHEN malformed THEN 'malformed'
            WHEN event_ts IS NULL OR user_id IS NULL OR session_id IS NULL OR event_type IS NULL THEN 'incomplete'
            WHEN @time(event_ts) IS NULL OR @number(user_id) IS NULL
                OR (content_id IS NOT NULL AND @number(content_id) IS NULL)
                OR (dwell_seconds IS NOT NULL AND TRY_CAST(@number(dwell_seconds) AS INT) IS NULL)
                OR (metadata IS NOT NULL AND NOT @is_json(metadata)) THEN 'mistyped'
            WHEN @number(user_id) NOT IN (SELECT user_id FROM dim_users)
                OR @number(content_id) NOT IN (SELECT content_id FROM dim_contents) THEN 'orphan'
        END AS fault
    FROM read_event_csv
)
SELECT file_id, count(line_no) AS records,
    count(*) FILTER (fault = 'malformed') AS malformed_lines,
    count(*) FILTER (fault = 'incomplete') AS incomplete_lines,
    count(*) FILTER (fault = 'mistyped') AS mistyped_lines, count(*) FILTER (fault = 'orphan') AS orphan_lines,
    count(fault) = 0 AS accepted
FROM (SELECT DISTINCT file_id FROM event_csv_lines) LEFT JOIN judged USING (file_id)
GROUP BY ALL
