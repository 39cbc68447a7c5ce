WITH m AS (SELECT dir, min(landed_at) AS marker_at FROM input_files WHERE name = '_SUCCESS' GROUP BY dir)
SELECT f.file_id, f.dir, f.name, (epoch_us(f.landed_at) - epoch_us(m.marker_at)) / 1e6 AS lag_seconds
FROM input_files f JOIN m USING (dir) WHERE NOT starts_with(f.name, '_') AND NOT starts_with(f.name, '.') AND f.landed_at > m.marker_at
