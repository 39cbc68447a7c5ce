WITH rl AS (
    SELECT DISTINCT ON (t.file_id, t.line_no) t.file_id, t.line_no, t.line, f.dir
    FROM text_lines t JOIN input_files f ON f.file_id = t.file_id
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')
),
a AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM rl),
p AS (SELECT t[i] AS word1, t[i + 1] AS word2 FROM (SELECT t, unnest(range(1, len(t))) AS i FROM a WHERE len(t) >= 2))
SELECT word1, word2, count(*) AS n FROM p GROUP BY word1, word2
