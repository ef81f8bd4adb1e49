SELECT DISTINCT ON (load_ts, @number(raw.user_id)) load_ts, @number(raw.user_id) AS user_id,
    coalesce(@time(signup_at), TIMESTAMP '2025-01-01') AS signup_at,
    coalesce(@present(age_group), 'unknown') AS age_group,
    coalesce(@present(gender), 'U') AS gender,
    coalesce(@present(region), 'unknown') AS region,
    coalesce(@present(acquisition_channel), 'unknown') AS acquisition_channel
FROM raw_users raw
WHERE @number(raw.user_id) IS NOT NULL
ORDER BY line_no
