WITH lines AS (
    SELECT file_id, line_no, line_text, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
        ) AS fields
    FROM event_csv_lines
)
SELECT file_id, line.line_no, header.fields AS names,
    NOT line.well_quoted OR len(line.fields) > len(header.fields) AS malformed,
    CASE WHEN NOT malformed THEN list_transform(line.fields, lambda f: @present(f)) END AS fields
FROM lines line JOIN lines header USING (file_id)
WHERE header.is_header AND NOT line.is_header AND line.line_text <> ''
