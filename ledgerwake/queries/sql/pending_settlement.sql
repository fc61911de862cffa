WITH pending AS (
    SELECT * FROM clean_events WHERE table_name = 'transactions' AND op <> 'd' AND status = 'PENDING'
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY seq) = 1
), endings AS (
    SELECT * FROM clean_events
    WHERE table_name = 'transactions' AND (op = 'd' OR status IN ('COMPLETED', 'FAILED'))
)
SELECT p.transaction_id, p.account_id, p.transaction_type, p.amount, p.changed_at AS pending_at,
    CASE WHEN e.op = 'd' THEN 'DELETED' ELSE coalesce(e.status, 'OPEN') END AS outcome,
    e.changed_at AS resolved_at, e.source_ts_ms - p.source_ts_ms AS wait_ms
FROM pending p ASOF LEFT JOIN endings e ON e.row_id = p.row_id AND p.seq < e.seq
