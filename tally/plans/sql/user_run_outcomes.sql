WITH req AS (SELECT DISTINCT ON (request_id) * FROM job_requests), ev AS (SELECT DISTINCT * FROM run_events),
cur AS (
    SELECT request_id, attempt, state, event_time FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id
            ORDER BY attempt DESC, CASE WHEN state IN ('SUCCEEDED','FAILED','KILLED') THEN 2 WHEN state = 'RUNNING' THEN 1 ELSE 0 END DESC, event_time DESC, state ASC) AS rn
        FROM ev) WHERE rn = 1
),
o AS (SELECT req.user_name, coalesce(cur.state, 'NONE') AS outcome FROM req LEFT JOIN cur USING (request_id))
SELECT user_name, count(*) AS n_requests,
       count(*) FILTER (WHERE outcome = 'SUCCEEDED') AS n_succeeded,
       count(*) FILTER (WHERE outcome = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE outcome = 'KILLED') AS n_killed,
       count(*) FILTER (WHERE outcome NOT IN ('SUCCEEDED','FAILED','KILLED')) AS n_unfinished
FROM o GROUP BY user_name
