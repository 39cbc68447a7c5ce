WITH rl AS (
    SELECT DISTINCT ON (t.file_id, t.line_no) t.file_id, t.line_no, t.line, f.dir, f.landed_at
    FROM number_lines t JOIN input_files f ON f.file_id = t.file_id
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')
),
p AS (SELECT dir, file_id, landed_at, CASE WHEN regexp_full_match(NULLIF(regexp_extract(line, '[^ \t\n\r\f]+'), ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(regexp_extract(line, '[^ \t\n\r\f]+'), '') AS BIGINT) END AS v FROM rl),
pf AS (SELECT dir, file_id, landed_at, max(v) AS file_max FROM p GROUP BY dir, file_id, landed_at)
SELECT dir, file_id, landed_at, file_max,
       max(file_max) OVER (PARTITION BY dir ORDER BY landed_at, file_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max
FROM pf
