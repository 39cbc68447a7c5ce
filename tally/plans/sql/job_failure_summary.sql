WITH rl AS (
    SELECT DISTINCT ON (t.file_id, t.line_no) t.file_id, t.line_no, t.line, f.dir
    FROM number_lines t JOIN input_files f ON f.file_id = t.file_id
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')
),
tok AS (SELECT dir, file_id, line_no, line, NULLIF(regexp_extract(line, '[^ \t\n\r\f]+'), '') AS t FROM rl),
fl AS (
    SELECT dir, file_id, line_no,
           coalesce(t IS NOT NULL, false) AS has_token,
           coalesce(regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL, false) AS long_ok,
           coalesce(regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NOT NULL, false) AS int_ok,
           coalesce(regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS INTEGER) IS NOT NULL, false) AS whole_int_ok,
           coalesce(regexp_full_match(t, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)'), false) AS double_ok
    FROM tok
),
jobs AS (
    SELECT * FROM (VALUES ('CountInstances'), ('RemoveDuplicates'), ('Average'), ('MaxInt'),
                          ('MaxIntv2'), ('MaxIntDefinitiveGuide')) AS j(main_class)
),
bad AS (
    SELECT fl.dir, jobs.main_class, fl.file_id, fl.line_no FROM fl, jobs
    WHERE (jobs.main_class = 'CountInstances' AND NOT has_token)
       OR (jobs.main_class IN ('RemoveDuplicates', 'MaxInt') AND NOT long_ok)
       OR (jobs.main_class = 'Average' AND NOT double_ok)
       OR (jobs.main_class = 'MaxIntv2' AND NOT int_ok)
       OR (jobs.main_class = 'MaxIntDefinitiveGuide' AND NOT whole_int_ok)
)
SELECT dir, main_class, count(*) AS n_bad,
       first(file_id ORDER BY file_id, line_no) AS first_bad_file_id,
       first(line_no ORDER BY file_id, line_no) AS first_bad_line_no
FROM bad GROUP BY dir, main_class
