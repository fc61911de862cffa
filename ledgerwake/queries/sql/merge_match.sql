WITH target AS (
    SELECT * FROM rebuilt_facts WHERE as_of = 2
), incoming AS (
    SELECT *, (SELECT coalesce(max(ingested_at), '1900-01-01') FROM target) AS mark
    FROM raw_events
    WHERE table_name = 'transactions' AND stage = 3 AND op <> 'd' AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY source_ts_ms DESC NULLS LAST, msg_offset DESC, msg_partition DESC, ingested_at DESC
    ) = 1
)
SELECT i.transaction_id,
    CASE WHEN (changed_at > mark) IS NOT TRUE THEN 'skip'
         WHEN t.transaction_id IS NULL THEN 'insert' ELSE 'update' END AS merge_action,
    t.transaction_id IS NOT NULL AS in_target, changed_at, mark,
    t.status AS old_status, i.status AS new_status, t.amount AS old_amount, i.amount AS new_amount
FROM incoming i LEFT JOIN target t ON t.transaction_id = i.transaction_id
