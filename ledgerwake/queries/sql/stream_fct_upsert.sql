SELECT t.transaction_id, t.account_id, x.customer_id, t.transaction_type, t.amount, t.merchant,
    t.status, t.transaction_ts, t.changed_at AS ingested_at
FROM typed_events t LEFT JOIN stg_accounts x ON x.account_id = t.account_id
WHERE t.table_name = 'transactions' AND t.stage <> 4 AND t.op <> 'd' AND t.transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY t.transaction_id
    ORDER BY t.source_ts_ms DESC NULLS FIRST, t.msg_offset DESC, t.msg_partition DESC,
        t.ingested_at DESC, t.stage DESC
) = 1
