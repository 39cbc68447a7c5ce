WITH h AS (SELECT * FROM input_files f WHERE NOT (NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.'))),
l AS (SELECT DISTINCT file_id, line_no FROM (SELECT file_id, line_no FROM text_lines UNION ALL SELECT file_id, line_no FROM number_lines)),
hl AS (SELECT h.dir, count(*) AS n FROM l JOIN h USING (file_id) GROUP BY h.dir)
SELECT h.dir, count(*) AS n_hidden, coalesce(any_value(hl.n), 0) AS n_hidden_lines,
       list_sort(list(DISTINCT h.name)) AS names
FROM h LEFT JOIN hl USING (dir) GROUP BY h.dir
