WITH totals AS (
    SELECT DISTINCT table_name, ingested_at, count(*) OVER so_far AS n,
        max(source_ts_ms) OVER so_far AS newest_ms
    FROM raw_events
    WINDOW so_far AS (PARTITION BY table_name ORDER BY ingested_at)
), seen AS (
    SELECT r.*, coalesce(n, 0) AS total_rows, newest_ms
    FROM (
        SELECT started_at, unnest(['customers', 'accounts', 'transactions']) AS table_name
        FROM run_times WHERE job_name = 'refresh'
    ) r
    ASOF LEFT JOIN totals t ON t.table_name = r.table_name AND r.started_at > t.ingested_at
)
SELECT started_at, table_name, total_rows,
    total_rows - lag(total_rows, 1, 0) OVER (PARTITION BY table_name ORDER BY started_at) AS new_rows,
    make_timestamp(newest_ms * 1000) AS newest_change,
    epoch_us(started_at) // 1000 - newest_ms AS staleness_ms
FROM seen
