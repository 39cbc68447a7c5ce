WITH req AS (SELECT DISTINCT ON (request_id) * FROM job_requests),
p AS (SELECT request_id, submitted_at, user_name, args[2] AS output_path FROM req
      WHERE len(args) >= 2 AND args[2] IS NOT NULL)
SELECT output_path, count(*) AS n_requests,
       arg_min(request_id, (submitted_at, request_id)) AS first_request_id,
       count(DISTINCT user_name) AS n_users
FROM p GROUP BY output_path HAVING count(*) >= 2
