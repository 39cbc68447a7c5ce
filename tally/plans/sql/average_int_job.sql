WITH rl AS (
    SELECT DISTINCT ON (t.file_id, t.line_no) t.file_id, t.line_no, t.line, f.dir
    FROM number_lines t JOIN input_files f ON f.file_id = t.file_id
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')
),
p AS (SELECT dir, CASE WHEN regexp_full_match(NULLIF(regexp_extract(line, '[^ \t\n\r\f]+'), ''), '[+-]?[0-9]+') THEN TRY_CAST(NULLIF(regexp_extract(line, '[^ \t\n\r\f]+'), '') AS INTEGER) END AS x FROM rl)
SELECT dir, 'Average' AS key, CAST(CAST(sum(CAST(x AS HUGEINT)) AS HUGEINT) // count(*) AS INTEGER) AS mean
FROM p GROUP BY dir HAVING count(x) = count(*)
