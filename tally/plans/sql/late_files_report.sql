SELECT file_id, dir, name, (epoch_us(landed_at) - epoch_us(written_at)) / 1e6 AS delay_seconds,
       NOT starts_with(name, '_') AND NOT starts_with(name, '.') AS visible
FROM input_files WHERE epoch_us(landed_at) - epoch_us(written_at) > 7200000000
