WITH req AS (SELECT DISTINCT ON (request_id) * FROM job_requests), ev AS (SELECT DISTINCT * FROM run_events),
fr AS (SELECT request_id, min(event_time) AS run_at FROM ev WHERE state = 'RUNNING' AND attempt = 1 GROUP BY request_id),
w AS (SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, (epoch_us(fr.run_at) - epoch_us(req.submitted_at)) / 1e6 AS wait
      FROM req JOIN fr USING (request_id)),
o AS (SELECT day, wait, row_number() OVER (PARTITION BY day ORDER BY wait) AS pos,
             count(*) OVER (PARTITION BY day) AS n, max(wait) OVER (PARTITION BY day) AS max_wait FROM w)
SELECT day, n, wait AS median_wait, max_wait FROM o WHERE pos = (n + 1) // 2
