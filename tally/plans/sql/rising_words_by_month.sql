WITH rl AS (
    SELECT DISTINCT ON (t.file_id, t.line_no) t.file_id, t.line_no, t.line, f.dir, f.landed_at
    FROM text_lines t JOIN input_files f ON f.file_id = t.file_id
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')),
c AS (SELECT date_trunc('month', CAST(timezone('UTC', landed_at) AS DATE)) AS month, word, count(*) AS n
      FROM (SELECT landed_at, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM rl) GROUP BY ALL),
t AS (SELECT month, sum(n) AS total FROM c GROUP BY month),
g AS (SELECT c.month, c.word, c.n, coalesce(p.n, 0) AS previous_n, c.n / t.total - coalesce(p.n, 0) / pt.total AS growth
      FROM c JOIN t USING (month) JOIN t pt ON pt.month = c.month - INTERVAL 1 MONTH
      LEFT JOIN c p ON p.word = c.word AND p.month = c.month - INTERVAL 1 MONTH),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY growth DESC, encode(word)) AS rank FROM g WHERE growth > 0)
SELECT CAST(month AS DATE) AS month, CAST(rank AS INTEGER) AS rank, word, n, previous_n, growth FROM r WHERE rank <= 20
