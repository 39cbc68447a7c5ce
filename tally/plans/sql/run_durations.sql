WITH ev AS (SELECT DISTINCT * FROM run_events),
top AS (SELECT request_id, max(attempt) AS attempts FROM ev GROUP BY request_id),
last AS (SELECT ev.* FROM ev JOIN top ON ev.request_id = top.request_id AND ev.attempt = top.attempts),
fin AS (
    SELECT request_id, state, event_time FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY event_time DESC, state ASC) AS rn
        FROM last WHERE state IN ('SUCCEEDED','FAILED','KILLED')) WHERE rn = 1),
run AS (SELECT request_id, min(event_time) AS run_start FROM last WHERE state = 'RUNNING' GROUP BY request_id)
SELECT fin.request_id, fin.state AS final_state,
       (epoch_us(fin.event_time) - epoch_us(run.run_start)) / 1e6 AS run_seconds,
       CAST(top.attempts AS INTEGER) AS attempts
FROM fin JOIN top USING (request_id) LEFT JOIN run USING (request_id)
