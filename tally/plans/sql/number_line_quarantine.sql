WITH rl AS (
    SELECT DISTINCT ON (t.file_id, t.line_no) t.file_id, t.line_no, t.line, f.dir
    FROM number_lines t JOIN input_files f ON f.file_id = t.file_id
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')
),
p AS (SELECT file_id, line_no, line, NULLIF(regexp_extract(line, '[^ \t\n\r\f]+'), '') AS tok FROM rl),
q AS (SELECT file_id, line_no, line,
             coalesce(tok IS NOT NULL, false) AS has_token,
             coalesce(CASE WHEN regexp_full_match(tok, '[+-]?[0-9]+') THEN TRY_CAST(tok AS BIGINT) END IS NOT NULL, false) AS long_ok,
             coalesce(CASE WHEN regexp_full_match(tok, '[+-]?[0-9]+') THEN TRY_CAST(tok AS INTEGER) END IS NOT NULL, false) AS int_ok,
             coalesce(CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INTEGER) END IS NOT NULL, false) AS whole_int_ok,
             coalesce(CASE WHEN regexp_full_match(tok, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') THEN TRY_CAST(regexp_replace(tok, '[fFdD]$', '') AS DOUBLE) END IS NOT NULL, false) AS double_ok
      FROM p)
SELECT * FROM q WHERE NOT (has_token AND long_ok AND int_ok AND whole_int_ok AND double_ok)
