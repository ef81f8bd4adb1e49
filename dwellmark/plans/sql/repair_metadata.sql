WITH judged AS (
    SELECT line_no, @trimmed(given) AS payload,
        CASE WHEN payload = '' THEN 'defaulted' WHEN @is_json(payload) THEN 'kept' ELSE 'wrapped' END AS repair
    FROM (SELECT line_no, coalesce(@present(metadata), '') AS given FROM raw_events)
)
SELECT line_no,
    CASE repair WHEN 'defaulted' THEN '{}' WHEN 'kept' THEN payload
        ELSE json_object('raw', payload)::VARCHAR END AS metadata,
    repair
FROM judged
