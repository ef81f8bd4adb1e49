-- DuckDB also accepts NaN, Infinity and trailing commas.
coalesce(json_valid($1)
    AND NOT regexp_matches(regexp_replace($1, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'), false)
