WITH rl AS (
    SELECT DISTINCT ON (t.file_id, t.line_no) t.file_id, t.line_no, t.line, f.dir, f.landed_at
    FROM text_lines t JOIN input_files f ON f.file_id = t.file_id
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')),
l AS (SELECT CAST(date_trunc('month', CAST(timezone('UTC', landed_at) AS DATE)) AS DATE) AS month,
             string_split(dir, '/')[3] AS team, dir, file_id, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS words FROM rl),
levels AS (SELECT unnest([0, 1, 2, 3]) AS level),
x AS (SELECT level, CASE WHEN level >= 1 THEN month END AS month, CASE WHEN level >= 2 THEN team END AS team,
             CASE WHEN level >= 3 THEN dir END AS dir, file_id, words FROM l, levels),
v AS (SELECT level, month, team, dir, count(DISTINCT file_id) AS n_files, count(*) AS n_lines,
             CAST(sum(coalesce(len(words), 0)) AS BIGINT) AS n_tokens FROM x GROUP BY ALL),
w AS (SELECT level, month, team, dir, count(DISTINCT word) AS n_words
      FROM (SELECT level, month, team, dir, unnest(words) AS word FROM x) GROUP BY ALL)
SELECT v.*, coalesce(n_words, 0) AS n_words FROM v LEFT JOIN w ON v.level = w.level AND v.month IS NOT DISTINCT FROM w.month
    AND v.team IS NOT DISTINCT FROM w.team AND v.dir IS NOT DISTINCT FROM w.dir
