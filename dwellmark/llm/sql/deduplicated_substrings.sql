-- Every window of 50 words is compared by its digest with all others.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS parts FROM documents
), words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS position FROM split
), phrases AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN md5_number(string_agg(word, ' ') OVER ahead) END AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), owners AS (
    SELECT phrase, min(doc_id) AS first_doc_id FROM phrases GROUP BY phrase
), judged AS (
    SELECT doc_id, word, position, coalesce(bool_or(first_doc_id < doc_id) OVER behind, false) AS is_removed
    FROM phrases LEFT JOIN owners USING (phrase)
    WINDOW behind AS (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
