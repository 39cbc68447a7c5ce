WITH rl AS (
    SELECT DISTINCT ON (t.file_id, t.line_no) t.file_id, t.line_no, t.line, f.dir, f.name, f.landed_at
    FROM text_lines t JOIN input_files f ON f.file_id = t.file_id
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')
),
toks AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM rl),
fd AS (SELECT word, min(day) AS day FROM toks GROUP BY word),
nw AS (SELECT day, count(*) AS new_words FROM fd GROUP BY day),
nt AS (SELECT day, count(*) AS n_tokens FROM toks GROUP BY day)
SELECT nt.day, coalesce(nw.new_words, 0) AS new_words,
       CAST(sum(coalesce(nw.new_words, 0)) OVER (ORDER BY nt.day) AS BIGINT) AS cumulative_words,
       nt.n_tokens
FROM nt LEFT JOIN nw USING (day)
