WITH rl AS (
    SELECT DISTINCT ON (t.file_id, t.line_no) t.file_id, t.line_no, t.line, f.dir
    FROM text_lines t JOIN input_files f ON f.file_id = t.file_id
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')
),
l AS (SELECT dir, coalesce(len(regexp_extract_all(line, '[^ \t\n\r\f]+')), 0) AS t FROM rl),
pd AS (SELECT dir, sum(t) AS n_tokens, count(*) AS n_lines, count(*) FILTER (WHERE t = 0) AS n_blank FROM l GROUP BY dir),
v AS (SELECT dir, count(DISTINCT w) AS n_distinct FROM (SELECT dir, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS w FROM rl) GROUP BY dir)
SELECT pd.dir, CAST(n_tokens AS BIGINT) AS n_tokens, coalesce(v.n_distinct, 0) AS n_distinct, n_lines, n_blank
FROM pd LEFT JOIN v USING (dir)
