-- uses: canonical_event_ids
WITH fields AS (
    SELECT table_name, line_no, load_ts, column_name, @present(given) AS field
    FROM (
        SELECT 'raw_users' AS table_name, * FROM raw_users
        UNION ALL BY NAME SELECT 'raw_contents' AS table_name, * FROM raw_contents
        UNION ALL BY NAME SELECT 'raw_events' AS table_name, * FROM raw_events
    ) UNPIVOT INCLUDE NULLS (given FOR column_name IN (COLUMNS(* EXCLUDE (table_name, line_no, load_ts))))
), rules AS (
    SELECT table_name, rule, unnest(string_split(names, ' ')) AS column_name, bound
    FROM (VALUES
        ('raw_users', 'not_null', 'user_id signup_at', NULL),
        ('raw_users', 'type', 'user_id signup_at', NULL),
        ('raw_users', 'length', 'age_group', 20),
        ('raw_users', 'length', 'gender', 10),
        ('raw_users', 'length', 'region', 100),
        ('raw_users', 'length', 'acquisition_channel', 50),
        ('raw_users', 'unique', 'user_id', NULL),
        ('raw_contents', 'not_null', 'content_id content_title content_category content_type publish_at', NULL),
        ('raw_contents', 'type', 'content_id author_id publish_at', NULL),
        ('raw_contents', 'length', 'content_category', 100),
        ('raw_contents', 'length', 'content_type', 30),
        ('raw_contents', 'unique', 'content_id', NULL),
        ('raw_events', 'not_null', 'event_id event_ts user_id content_id session_id event_type', NULL),
        ('raw_events', 'type', 'event_ts user_id content_id dwell_seconds', NULL),
        ('raw_events', 'length', 'event_type device_type', 30),
        ('raw_events', 'length', 'session_id referrer', 100),
        ('raw_events', 'unique', 'event_id', NULL),
        ('raw_events', 'foreign_key', 'user_id content_id', NULL)
    ) AS listed(table_name, rule, names, bound)
), parsed AS (
    SELECT fields.*,
        CASE
            WHEN field IS NULL THEN NULL
            WHEN column_name = 'event_id' THEN ids.event_id
            WHEN column_name = 'dwell_seconds' THEN TRY_CAST(@number(field) AS INT)::VARCHAR
            WHEN column_name IN ('signup_at', 'publish_at', 'event_ts') THEN @time(field)::VARCHAR
            ELSE @number(field)::VARCHAR
        END AS value
    FROM fields LEFT JOIN canonical_event_ids ids USING (line_no)
), known AS (
    SELECT column_name, value, min(load_ts) AS since
    FROM (
        SELECT column_name, value, load_ts FROM parsed WHERE table_name <> 'raw_events'
        UNION ALL SELECT 'user_id', user_id::VARCHAR, '-infinity'::TIMESTAMP FROM dim_users
        UNION ALL SELECT 'content_id', content_id::VARCHAR, '-infinity'::TIMESTAMP FROM dim_contents
    )
    GROUP BY ALL
), judged AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, column_name, load_ts, value) AS occurrence
    FROM parsed LEFT JOIN known USING (column_name, value)
)
SELECT table_name, column_name, rule, count(line_no) FILTER (
    CASE rule
        WHEN 'not_null' THEN field IS NULL
        WHEN 'type' THEN field IS NOT NULL AND value IS NULL
        WHEN 'length' THEN length(field) > bound
        WHEN 'unique' THEN value IS NOT NULL AND occurrence > 1
        ELSE value IS NOT NULL AND (since IS NULL OR since > load_ts)
    END
) AS violations
FROM rules LEFT JOIN judged USING (table_name, column_name)
GROUP BY ALL
