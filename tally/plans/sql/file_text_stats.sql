WITH rl AS (
    SELECT DISTINCT ON (t.file_id, t.line_no) t.file_id, t.line_no, t.line, f.dir
    FROM text_lines t JOIN input_files f ON f.file_id = t.file_id
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')
),
l AS (SELECT file_id, coalesce(len(regexp_extract_all(line, '[^ \t\n\r\f]+')), 0) AS t, coalesce(length(line), 0) AS c, line FROM rl)
SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE t = 0) AS n_blank,
       CAST(sum(t) AS BIGINT) AS n_tokens, CAST(sum(c) AS BIGINT) AS n_chars,
       CAST(max(c) AS INTEGER) AS max_line_chars,
       count(*) FILTER (WHERE ends_with(line, chr(13))) AS n_cr
FROM l GROUP BY file_id
