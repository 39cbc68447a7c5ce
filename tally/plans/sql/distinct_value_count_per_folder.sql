WITH rl AS (
    SELECT DISTINCT ON (t.file_id, t.line_no) t.file_id, t.line_no, t.line, f.dir
    FROM number_lines t JOIN input_files f ON f.file_id = t.file_id
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')
),
vals AS (SELECT dir, file_id, line_no, line, NULLIF(regexp_extract(line, '[^ \t\n\r\f]+'), '') AS tok FROM rl),
parsed AS (SELECT dir, file_id, line_no, line, tok, CASE WHEN regexp_full_match(tok, '[+-]?[0-9]+') THEN TRY_CAST(tok AS BIGINT) END AS v FROM vals)
SELECT dir, count(DISTINCT v) AS n_distinct, count(v) AS n_valid, count(*) - count(v) AS n_invalid
FROM parsed GROUP BY dir
