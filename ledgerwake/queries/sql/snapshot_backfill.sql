WITH arrivals AS (
    SELECT e.*, r.started_at
    FROM (SELECT * FROM raw_events WHERE table_name = 'accounts' AND op <> 'd' AND row_id IS NOT NULL) e
    ASOF JOIN (SELECT * FROM run_times WHERE job_name = 'snapshot') r ON e.ingested_at < r.started_at
), staged AS (
    SELECT DISTINCT account_id, started_at,
        arg_max(
            struct_pack(customer_id, account_type, account_status, balance, currency, changed_at),
            (source_ts_ms IS NULL, coalesce(source_ts_ms, 0), msg_offset, msg_partition, ingested_at)
        ) OVER (PARTITION BY account_id ORDER BY started_at) AS s
    FROM arrivals
), opened AS (
    SELECT * FROM staged
    WINDOW runs AS (PARTITION BY account_id ORDER BY started_at)
    QUALIFY row_number() OVER runs = 1 OR s.changed_at > lag(s.changed_at) OVER runs
)
SELECT account_id, s.customer_id, s.account_type, s.account_status, s.balance, s.currency,
    s.changed_at AS valid_from,
    lead(s.changed_at) OVER (PARTITION BY account_id ORDER BY started_at) AS valid_to,
    started_at AS recorded_at
FROM opened
