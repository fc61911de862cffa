WITH stored AS (
    SELECT * EXCLUDE (as_of) FROM rebuilt_facts WHERE as_of = 2 AND transaction_id IS NOT NULL
), changes AS (
    SELECT t.transaction_id, t.account_id, a.customer_id, t.transaction_type, t.amount, t.merchant,
        t.status, t.transaction_ts, t.changed_at AS ingested_at
    FROM raw_events t LEFT JOIN stg_accounts a ON a.account_id = t.account_id
    WHERE t.table_name = 'transactions' AND t.op <> 'd' AND t.transaction_id IS NOT NULL
        AND t.changed_at >= (SELECT coalesce(max(ingested_at), '1900-01-01') FROM stored) - INTERVAL 24 HOURS
    QUALIFY row_number() OVER (
        PARTITION BY t.transaction_id
        ORDER BY t.source_ts_ms DESC, t.msg_offset DESC, t.msg_partition DESC, t.ingested_at DESC
    ) = 1
)
SELECT *, 2 AS last_run FROM changes
UNION ALL
SELECT *, 1 FROM stored ANTI JOIN changes USING (transaction_id)
