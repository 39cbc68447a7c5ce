WITH rl AS (
    SELECT DISTINCT ON (t.file_id, t.line_no) t.file_id, t.line_no, t.line, f.dir
    FROM text_lines t JOIN input_files f ON f.file_id = t.file_id
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')
),
toks AS (SELECT dir, file_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM rl),
c AS (SELECT file_id, word, count(*) AS n FROM toks GROUP BY file_id, word),
t AS (SELECT file_id, sum(n) AS t_f FROM c GROUP BY file_id),
d AS (SELECT word, count(*) AS df_w FROM c GROUP BY word),
nf AS (SELECT count(*) AS nf FROM t)
SELECT c.file_id, c.word, c.n / t.t_f AS tf, ln(nf.nf / d.df_w) AS idf, (c.n / t.t_f) * ln(nf.nf / d.df_w) AS tf_idf
FROM c JOIN t USING (file_id) JOIN d USING (word) CROSS JOIN nf
