WITH landed AS (
    SELECT file_path, dt, max(landed_at) AS landed_at, count(*) FILTER (outcome = 'loaded') AS records
    FROM decoded_lines GROUP BY file_path, dt
)
SELECT landed.*, run_id, (epoch_us(started_at) - epoch_us(landed_at)) // 1000000 AS wait_seconds,
    run_id IS NULL AS stranded
FROM landed
LEFT JOIN job_runs ON job_name = 'refresh' AND succeeded AND run_date = dt AND started_at > landed_at
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY started_at, run_id) = 1
