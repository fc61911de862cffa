SELECT transaction_id, account_id, transaction_type, amount, merchant, status, transaction_ts,
    changed_at AS ingested_at
FROM raw_events WHERE table_name = 'transactions' AND op <> 'd'
