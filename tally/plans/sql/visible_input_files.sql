WITH l AS (
    SELECT DISTINCT ON (file_id, line_no) file_id, line_no, line
    FROM (SELECT file_id, line_no, line FROM text_lines UNION ALL SELECT file_id, line_no, line FROM number_lines)),
pf AS (SELECT file_id, count(*) AS n_lines, sum(coalesce(octet_length(encode(line)), 0) + 1) AS n_bytes
       FROM l GROUP BY file_id)
SELECT f.file_id, f.dir, f.name, coalesce(pf.n_lines, 0) AS n_lines, CAST(coalesce(pf.n_bytes, 0) AS BIGINT) AS n_bytes
FROM input_files f LEFT JOIN pf USING (file_id) WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')
