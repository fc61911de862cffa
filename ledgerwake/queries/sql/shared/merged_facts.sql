-- The fact built at stage built and then merged above its high-water mark at the next stage.
WITH marks AS (
    SELECT built, coalesce(max(ingested_at), TIMESTAMP '1900-01-01') AS mark
    FROM range(2, 4) AS stages(built) LEFT JOIN rebuilt_facts ON as_of = built
    GROUP BY built
), changes AS (
    SELECT built, t.transaction_id, t.account_id, a.customer_id, t.transaction_type, t.amount,
        t.merchant, t.status, t.transaction_ts, t.changed_at AS ingested_at
    FROM typed_events t
    JOIN marks ON t.stage <= built + 1 AND t.changed_at > mark
    LEFT JOIN newest_events a ON a.table_name = 'accounts' AND a.as_of = built + 1 AND a.row_id = t.account_id
    WHERE t.table_name = 'transactions' AND t.op <> 'd'
    QUALIFY row_number() OVER (
        PARTITION BY built, t.transaction_id
        ORDER BY t.source_ts_ms DESC, t.msg_offset DESC, t.msg_partition DESC, t.ingested_at DESC
    ) = 1
)
SELECT * FROM changes
UNION ALL
SELECT f.* FROM rebuilt_facts f
ANTI JOIN changes c ON c.built = f.as_of AND c.transaction_id = f.transaction_id
WHERE f.as_of IN (2, 3)
