SELECT transaction_id, account_id, customer_id, transaction_type, amount::DOUBLE AS amount, merchant,
    status, transaction_ts, TIMESTAMP '2026-01-29' AS ingested_at, account_type, account_status,
    balance::DOUBLE AS balance, first_name || ' ' || last_name AS full_name
FROM src_transactions
LEFT JOIN src_accounts USING (account_id)
LEFT JOIN src_customers USING (customer_id)
