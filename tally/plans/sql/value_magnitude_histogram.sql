WITH rl AS (
    SELECT DISTINCT ON (t.file_id, t.line_no) t.file_id, t.line_no, t.line, f.dir
    FROM number_lines t JOIN input_files f ON f.file_id = t.file_id
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')
),
vals AS (SELECT dir, file_id, line_no, line, NULLIF(regexp_extract(line, '[^ \t\n\r\f]+'), '') AS tok FROM rl),
parsed AS (SELECT dir, file_id, line_no, line, tok, CASE WHEN regexp_full_match(tok, '[+-]?[0-9]+') THEN TRY_CAST(tok AS BIGINT) END AS v FROM vals),
b AS (SELECT dir, v, CAST(CASE WHEN v = 0 THEN 0 WHEN v < 0 THEN -(length(CAST(v AS VARCHAR)) - 1)
                          ELSE length(CAST(v AS VARCHAR)) END AS INTEGER) AS bucket
      FROM parsed WHERE v IS NOT NULL)
SELECT dir, bucket, count(*) AS n, count(*) FILTER (WHERE v < -2147483648 OR v > 2147483647) AS beyond_int32
FROM b GROUP BY dir, bucket
