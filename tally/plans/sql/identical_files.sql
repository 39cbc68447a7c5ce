WITH rl AS (
    SELECT DISTINCT ON (t.file_id, t.line_no) t.file_id, t.line_no, t.line, f.dir
    FROM text_lines t JOIN input_files f ON f.file_id = t.file_id
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')
),
c AS (SELECT file_id, list(CASE WHEN line IS NULL THEN 'N' ELSE 'S' || line END ORDER BY line_no) AS content
      FROM rl GROUP BY file_id),
g AS (SELECT file_id, min(file_id) OVER (PARTITION BY content) AS group_id,
             count(*) OVER (PARTITION BY content) AS group_size FROM c)
SELECT file_id, group_id, group_size FROM g WHERE group_size >= 2
