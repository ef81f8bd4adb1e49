-- uses: clean_contents
SELECT content_id, content_title, content_category, content_type, author_id, publish_at,
    coalesce(any_value(is_published) OVER versions, true) AS is_published,
    coalesce(any_value(created_at) OVER versions, min(load_ts) OVER versions) AS created_at,
    coalesce(load_ts, updated_at) AS updated_at
FROM (SELECT * FROM dim_contents UNION ALL BY NAME SELECT * FROM clean_contents)
WINDOW versions AS (PARTITION BY content_id)
QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY load_ts DESC NULLS LAST) = 1
