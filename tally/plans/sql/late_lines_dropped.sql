WITH f AS (
    SELECT file_id, dir, written_at, landed_at FROM input_files
    WHERE NOT starts_with(name, '_') AND NOT starts_with(name, '.')
),
inst AS (SELECT landed_at, max(written_at) AS mw FROM f GROUP BY landed_at),
prev AS (
    SELECT landed_at,
           max(mw) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM inst
),
late AS (
    SELECT f.file_id, f.dir FROM f JOIN prev USING (landed_at)
    WHERE f.written_at < prev.latest_before - INTERVAL 2 HOUR
),
rl AS (SELECT DISTINCT ON (file_id, line_no) file_id, line_no, line FROM text_lines),
pf AS (
    SELECT file_id, count(*) AS n_lines,
           sum(coalesce(len(regexp_extract_all(line, '[^ \t\n\r\f]+')), 0)) AS n_tokens
    FROM rl WHERE file_id IN (SELECT file_id FROM late) GROUP BY file_id
)
SELECT late.dir, count(*) AS n_files, CAST(coalesce(sum(pf.n_lines), 0) AS BIGINT) AS n_lines,
       CAST(coalesce(sum(pf.n_tokens), 0) AS BIGINT) AS n_tokens
FROM late LEFT JOIN pf USING (file_id)
GROUP BY late.dir
