-- uses: related_contents
WITH RECURSIVE links AS (
    SELECT content_id, related_id FROM related_contents INTERSECT SELECT related_id, content_id FROM related_contents
), reached(content_id, origin) AS (
    SELECT content_id, content_id FROM links
    UNION
    SELECT related_id, origin FROM reached JOIN links USING (content_id) WHERE origin < related_id
)
SELECT content_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM reached
GROUP BY content_id
