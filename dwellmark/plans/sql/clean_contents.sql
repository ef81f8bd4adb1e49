SELECT DISTINCT ON (load_ts, @number(raw.content_id)) load_ts, @number(raw.content_id) AS content_id,
    coalesce(@present(content_title), 'untitled') AS content_title,
    coalesce(@present(content_category), 'unknown') AS content_category,
    coalesce(@present(content_type), 'article') AS content_type,
    coalesce(@number(author_id), 0) AS author_id,
    coalesce(@time(publish_at), TIMESTAMP '2025-01-01') AS publish_at
FROM raw_contents raw
WHERE @number(raw.content_id) IS NOT NULL
ORDER BY line_no
