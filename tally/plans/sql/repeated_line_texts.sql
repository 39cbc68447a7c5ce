WITH rl AS (
    SELECT DISTINCT ON (t.file_id, t.line_no) t.file_id, t.line_no, t.line, f.dir
    FROM text_lines t JOIN input_files f ON f.file_id = t.file_id
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')
)
SELECT line, count(DISTINCT file_id) AS n_files, count(*) AS n_lines
FROM rl WHERE regexp_matches(line, '[^ \t\n\r\f]+')
GROUP BY line HAVING count(DISTINCT file_id) >= 2
