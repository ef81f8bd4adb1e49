-- The numeric columns of the report $1, one per row, under its key column $2.
SELECT '$1' AS report, row_key, metric, value
FROM (
    SELECT $2::VARCHAR AS row_key,
        COLUMNS(lambda c: c NOT IN ('$2', 'content_title', 'content_category', 'region', 'acquisition_channel'))::DOUBLE
    FROM $1
) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (row_key))))
