-- uses: clean_users
SELECT user_id, NULL::TIMESTAMP AS first_load_ts FROM dim_users
UNION ALL
SELECT user_id, min(load_ts) FROM clean_users ANTI JOIN dim_users USING (user_id) GROUP BY ALL
