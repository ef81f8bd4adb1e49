WITH views AS (
    SELECT *, count(*) OVER (PARTITION BY content_id) AS sessions
    FROM (
        SELECT DISTINCT user_id, session_id, content_id FROM fact_user_events
        WHERE session_id <> 'unknown_session' AND content_id IS NOT NULL AND @is_view()
    )
), pairs AS (
    SELECT a.content_id, b.content_id AS related_id, count(*) AS shared_sessions,
        count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM views a JOIN views b USING (user_id, session_id)
    WHERE a.content_id <> b.content_id
    GROUP BY a.content_id, b.content_id, a.sessions, b.sessions
    HAVING count(*) >= 2
)
SELECT content_id, row_number() OVER (PARTITION BY content_id ORDER BY similarity DESC, shared_sessions DESC,
    related_id) AS place,
    related_id, shared_sessions, similarity
FROM pairs
QUALIFY place <= 5
