WITH l AS (
    SELECT DISTINCT ON (file_id, line_no) file_id, line_no
    FROM (SELECT file_id, line_no FROM text_lines UNION ALL SELECT file_id, line_no FROM number_lines)
),
pf AS (
    SELECT f.dir, l.file_id, count(*) AS n
    FROM l JOIN input_files f ON f.file_id = l.file_id
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')
    GROUP BY f.dir, l.file_id
),
pd AS (
    SELECT dir, count(*) AS n_files, sum(n) AS n_lines,
           first(file_id ORDER BY n DESC, file_id) AS largest_file_id, max(n) AS largest_file_lines
    FROM pf GROUP BY dir
)
SELECT dir, n_files, CAST(n_lines AS BIGINT) AS n_lines, n_lines / (SELECT sum(n_lines) FROM pd) AS line_share,
       largest_file_id, largest_file_lines, largest_file_lines / n_lines AS largest_file_share
FROM pd
