-- For each stage as_of, the fact as a full rebuild gives it.
SELECT t.as_of, t.transaction_id, t.account_id, a.customer_id, t.transaction_type, t.amount,
    t.merchant, t.status, t.transaction_ts, t.changed_at AS ingested_at
FROM newest_events t
LEFT JOIN newest_events a ON a.table_name = 'accounts' AND a.as_of = t.as_of AND a.row_id = t.account_id
WHERE t.table_name = 'transactions'
