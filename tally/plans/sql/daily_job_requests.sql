WITH req AS (SELECT DISTINCT ON (request_id) * FROM job_requests)
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, main_class, count(*) AS n_requests,
       count(DISTINCT user_name) AS n_users
FROM req GROUP BY ALL
