-- uses: clean_users
SELECT user_id, signup_at, age_group, gender, region, acquisition_channel,
    coalesce(any_value(is_active) OVER versions, true) AS is_active,
    coalesce(any_value(created_at) OVER versions, min(load_ts) OVER versions) AS created_at,
    coalesce(load_ts, updated_at) AS updated_at
FROM (SELECT * FROM dim_users UNION ALL BY NAME SELECT * FROM clean_users)
WINDOW versions AS (PARTITION BY user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY load_ts DESC NULLS LAST) = 1
