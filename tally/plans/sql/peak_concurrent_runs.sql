WITH runs AS (
    SELECT request_id, attempt, min(event_time) FILTER (state = 'RUNNING') AS a,
           max(event_time) FILTER (state IN ('SUCCEEDED', 'FAILED', 'KILLED')) AS b
    FROM run_events GROUP BY request_id, attempt),
ok AS (SELECT timezone('UTC', a) AS a, timezone('UTC', b) AS b FROM runs WHERE a < b),
pieces AS (SELECT d AS day, greatest(a, d) AS a, least(b, d + INTERVAL 1 DAY) AS b
           FROM (SELECT *, unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) AS d FROM ok) WHERE b > d),
-- The number of active runs only rises where one starts.
moments AS (SELECT DISTINCT day, a AS at FROM pieces),
active AS (SELECT m.day, m.at, count(*) AS n FROM moments m
           JOIN pieces p ON p.day = m.day AND p.a <= m.at AND m.at < p.b GROUP BY m.day, m.at),
peaks AS (SELECT day, max(n) AS peak FROM active GROUP BY day)
SELECT CAST(p.day AS DATE) AS day, p.peak,
       (SELECT timezone('UTC', min(a.at)) FROM active a WHERE a.day = p.day AND a.n = p.peak) AS peak_at,
       (SELECT sum(epoch_us(q.b) - epoch_us(q.a)) / 1e6 FROM pieces q WHERE q.day = p.day) AS active_seconds
FROM peaks p
