WITH ev AS (SELECT DISTINCT * FROM run_events),
cur AS (
    SELECT request_id, attempt, state, event_time FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id
            ORDER BY attempt DESC, CASE WHEN state IN ('SUCCEEDED','FAILED','KILLED') THEN 2 WHEN state = 'RUNNING' THEN 1 ELSE 0 END DESC, event_time DESC, state ASC) AS rn
        FROM ev) WHERE rn = 1
)
SELECT request_id, attempt, state, event_time AS state_at,
       state IN ('SUCCEEDED','FAILED','KILLED') AS is_final
FROM cur
