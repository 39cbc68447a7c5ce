WITH req AS (SELECT DISTINCT ON (request_id) * FROM job_requests),
dirs AS (SELECT DISTINCT CASE WHEN ends_with(dir, '/') THEN dir[1:length(dir) - 1] ELSE dir END AS folder FROM input_files f WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.')),
r AS (
    SELECT request_id, submitted_at, main_class, args, user_name,
           CASE WHEN len(args) >= 1 THEN args[1] END AS input_path,
           CASE WHEN len(args) >= 2 THEN args[2] END AS output_path
    FROM req),
e AS (
    SELECT r.*, CASE
        WHEN main_class IS NULL OR main_class NOT IN ('WordCount','CountInstances','RemoveDuplicates','Average','MaxInt','MaxIntv2','MaxIntDefinitiveGuide') THEN 'unknown_class'
        WHEN args IS NULL OR len(args) <> 2 THEN 'usage'
        WHEN NOT EXISTS (SELECT 1 FROM dirs WHERE dirs.folder = CASE WHEN ends_with(r.input_path, '/') THEN r.input_path[1:length(r.input_path) - 1] ELSE r.input_path END) THEN 'missing_input'
        END AS early
    FROM r),
o AS (
    SELECT e.*, CASE WHEN early IS NULL AND row_number() OVER (
        PARTITION BY output_path, early ORDER BY submitted_at, request_id) > 1
        THEN 'output_exists' END AS late
    FROM e),
acc AS (
    SELECT request_id, user_name,
           CASE WHEN ends_with(input_path, '/') THEN input_path[1:length(input_path) - 1] ELSE input_path END AS folder
    FROM o WHERE coalesce(early, late) IS NULL),
fd AS (SELECT DISTINCT dir, CASE WHEN ends_with(dir, '/') THEN dir[1:length(dir) - 1] ELSE dir END AS folder FROM input_files),
load AS (
    SELECT fd.dir, count(DISTINCT acc.request_id) AS n_requests, count(DISTINCT acc.user_name) AS n_users
    FROM acc JOIN fd USING (folder) GROUP BY fd.dir),
l AS (
    SELECT DISTINCT file_id, line_no
    FROM (SELECT file_id, line_no FROM text_lines UNION ALL SELECT file_id, line_no FROM number_lines)),
lc AS (
    SELECT f.dir, count(*) AS n_lines FROM l JOIN input_files f USING (file_id)
    WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.') GROUP BY f.dir)
SELECT load.dir, load.n_requests, load.n_users, coalesce(lc.n_lines, 0) AS n_lines
FROM load LEFT JOIN lc USING (dir)
