WITH req AS (SELECT DISTINCT ON (request_id) * FROM job_requests), ev AS (SELECT DISTINCT * FROM run_events),
cur AS (
    SELECT request_id, attempt, state, event_time FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id
            ORDER BY attempt DESC, CASE WHEN state IN ('SUCCEEDED','FAILED','KILLED') THEN 2 WHEN state = 'RUNNING' THEN 1 ELSE 0 END DESC, event_time DESC, state ASC) AS rn
        FROM ev) WHERE rn = 1
),
rc AS (SELECT req.*, cur.state FROM req JOIN cur USING (request_id) WHERE req.args IS NOT NULL)
SELECT a.request_id, a.user_name, a.main_class, a.state AS last_state,
       CASE WHEN len(a.args) >= 2 THEN a.args[2] || '-restart-' || CAST(a.request_id AS VARCHAR) END
           AS new_output_path
FROM rc a
WHERE a.state <> 'SUCCEEDED'
  AND NOT EXISTS (
    SELECT 1 FROM rc b
    WHERE b.state = 'SUCCEEDED' AND b.user_name = a.user_name
      AND b.main_class IS NOT DISTINCT FROM a.main_class AND b.args = a.args
      AND b.submitted_at > a.submitted_at)
