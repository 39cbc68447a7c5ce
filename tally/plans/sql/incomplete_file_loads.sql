WITH both_tables AS (SELECT 0 AS source, * FROM text_lines UNION ALL SELECT 1, * FROM number_lines),
l AS (SELECT DISTINCT ON (file_id, line_no) *, byte_offset + coalesce(octet_length(encode(line)), 0) + 1 AS line_end
      FROM both_tables b WHERE source = (SELECT min(source) FROM both_tables m WHERE m.file_id = b.file_id)),
g AS (SELECT *, greatest(byte_offset - coalesce(lag(line_end) OVER w, 0), 0) AS gap
      FROM l WINDOW w AS (PARTITION BY file_id ORDER BY line_no)),
pf AS (SELECT file_id, count(*) AS n_lines, count(*) FILTER (gap > 0) AS n_gaps, sum(gap) AS missing,
              arg_max(line_end, line_no) AS line_end FROM g GROUP BY file_id),
r AS (SELECT f.*, pf.n_lines, pf.n_gaps, pf.missing,
             CASE WHEN size_bytes IS NULL OR ends_with(name, '.gz') THEN 0
                  ELSE greatest(size_bytes - coalesce(line_end, 0), 0) END AS tail
      FROM input_files f LEFT JOIN pf USING (file_id)
      WHERE NOT starts_with(name, '_') AND NOT starts_with(name, '.'))
SELECT file_id, dir, name, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_gaps, 0) + CASE WHEN tail > 0 THEN 1 ELSE 0 END AS n_gaps,
       CAST(coalesce(missing, 0) + tail AS BIGINT) AS missing_bytes
FROM r WHERE coalesce(missing, 0) + tail > 0
