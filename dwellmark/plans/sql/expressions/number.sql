CASE WHEN regexp_full_match($1, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
    THEN TRY_CAST(trunc(TRY_CAST(trim($1) AS DECIMAL(38, 18))) AS BIGINT) END
