SELECT transaction_id, account_id, transaction_type, amount, merchant, status, transaction_ts,
    changed_at, date_trunc('month', transaction_ts)::DATE AS txn_month
FROM surviving_rows WHERE table_name = 'transactions'
