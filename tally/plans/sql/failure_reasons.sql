WITH ev AS (SELECT DISTINCT * FROM run_events)
SELECT state, detail, count(*) AS n_events, count(DISTINCT request_id) AS n_requests
FROM ev WHERE state IN ('FAILED','KILLED') GROUP BY state, detail
