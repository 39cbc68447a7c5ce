WITH rl AS (
    SELECT DISTINCT ON (t.file_id, t.line_no) t.file_id, t.line_no, t.line, f.dir
    FROM number_lines t JOIN input_files f ON f.file_id = t.file_id
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')
)
SELECT file_id, line_no, NULLIF(regexp_extract(line, '[^ \t\n\r\f]+'), '') AS token, NULLIF(regexp_extract(line, '[^ \t\n\r\f]+'), '') IS NOT NULL AS ok FROM rl
