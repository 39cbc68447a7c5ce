WITH both_tables AS (SELECT 0 AS source, * FROM text_lines UNION ALL SELECT 1, * FROM number_lines),
l AS (SELECT DISTINCT ON (file_id, line_no) *
      FROM both_tables b WHERE source = (SELECT min(source) FROM both_tables m WHERE m.file_id = b.file_id)),
pf AS (SELECT f.file_id, f.dir, f.name, count(*) AS n_lines, sum(coalesce(octet_length(encode(line)), 0) + 1) AS n_bytes
       FROM l JOIN input_files f USING (file_id)
       WHERE NOT starts_with(name, '_') AND NOT starts_with(name, '.') GROUP BY ALL),
p AS (SELECT *, (sum(n_bytes) OVER (PARTITION BY dir ORDER BY encode(name), file_id) - n_bytes) // 262144 AS part_no
      FROM pf WHERE n_bytes < 262144)
SELECT dir, CAST(part_no AS BIGINT) AS part_no, count(*) AS n_files, CAST(sum(n_lines) AS BIGINT) AS n_lines,
       CAST(sum(n_bytes) AS BIGINT) AS n_bytes, first(file_id ORDER BY encode(name), file_id) AS first_file_id,
       last(file_id ORDER BY encode(name), file_id) AS last_file_id
FROM p GROUP BY dir, part_no
