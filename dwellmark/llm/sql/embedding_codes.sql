-- Lloyd's algorithm, in which every part is measured against every entry of its codebook.
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding, row_number() OVER (ORDER BY vec_id, embedding) - 1 AS vector_no
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), components AS MATERIALIZED (
    SELECT vector_no, generate_subscripts(embedding, 1) AS position,
        (generate_subscripts(embedding, 1) - 1) // (len(embedding) // 4) AS part,
        floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS component
    FROM usable
), codebooks(step, part, entry, position, coordinate) AS (
    SELECT 0, part, vector_no, position, component FROM components WHERE vector_no < 256
    UNION ALL (
        WITH distances AS (
            SELECT vector_no, part, entry, sum((component - coordinate) * (component - coordinate)) AS distance
            FROM components JOIN codebooks USING (part, position)
            GROUP BY ALL
        ), assigned AS (
            SELECT vector_no, part, arg_min(entry, (distance, entry)) AS entry FROM distances GROUP BY vector_no, part
        ), means AS (
            SELECT part, entry, position, floor(sum(component) / count(*))::BIGINT AS mean
            FROM components JOIN assigned USING (vector_no, part)
            GROUP BY ALL
        )
        SELECT step + 1, part, entry, position, coalesce(mean, coordinate)
        FROM codebooks LEFT JOIN means USING (part, entry, position)
        WHERE step < 4
    )
), fitted AS MATERIALIZED (
    SELECT * FROM codebooks WHERE step = 4
), nearest AS (
    SELECT vector_no, part, entry, sum((component - coordinate) * (component - coordinate)) AS distance
    FROM components JOIN fitted USING (part, position)
    GROUP BY vector_no, part, entry
    QUALIFY row_number() OVER (PARTITION BY vector_no, part ORDER BY distance, entry) = 1
), coded AS (
    SELECT vector_no, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM nearest
    GROUP BY vector_no
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(coordinate::VARCHAR, ',' ORDER BY part, entry, position)) FROM fitted) AS codebooks_sha256
FROM usable JOIN coded USING (vector_no)
