WITH rl AS (
    SELECT DISTINCT ON (t.file_id, t.line_no) t.file_id, t.line_no, t.line, f.dir
    FROM text_lines t JOIN input_files f ON f.file_id = t.file_id
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')
)
SELECT file_id, line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT file_id, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM rl)
