-- The dated transaction events that some refresh sees, with that refresh's high-water mark.
SELECT transaction_id, source_ts_ms,
    max(source_ts_ms) OVER (
        ORDER BY started_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS mark_ms
FROM (
    SELECT * FROM raw_events
    WHERE table_name = 'transactions' AND op <> 'd' AND source_ts_ms IS NOT NULL
) e
ASOF JOIN (SELECT * FROM run_times WHERE job_name = 'refresh') r ON e.ingested_at < r.started_at
