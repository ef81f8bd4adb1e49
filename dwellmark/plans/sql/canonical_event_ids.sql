WITH given AS (
    SELECT line_no, @present(event_id) IS NULL AS is_missing, coalesce(@present(event_id), 'nan') AS raw_id
    FROM raw_events
), stripped AS (
    SELECT *, @trimmed(raw_id) AS id,
        replace(trim(replace(replace(id, 'urn:', ''), 'uuid:', ''), '{}'), '-', '') AS digits,
        regexp_full_match(digits, '[0-9a-fA-F]{32}') AS is_uuid
    FROM given
)
SELECT line_no, if(is_uuid, TRY_CAST(digits AS UUID)::VARCHAR, @uuid5(id)) AS event_id,
    CASE WHEN is_missing THEN 'missing' WHEN is_uuid THEN 'uuid' ELSE 'hashed' END AS id_kind
FROM stripped
