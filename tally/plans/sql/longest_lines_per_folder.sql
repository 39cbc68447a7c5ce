WITH rl AS (
    SELECT DISTINCT ON (t.file_id, t.line_no) t.file_id, t.line_no, t.line, f.dir
    FROM text_lines t JOIN input_files f ON f.file_id = t.file_id
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')
),
r AS (SELECT dir, file_id, line_no, length(line) AS chars,
             row_number() OVER (PARTITION BY dir ORDER BY length(line) DESC, file_id, line_no) AS rank
      FROM rl WHERE line IS NOT NULL)
SELECT dir, CAST(rank AS INTEGER) AS rank, file_id, line_no, CAST(chars AS INTEGER) AS chars FROM r WHERE rank <= 10
