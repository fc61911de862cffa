SELECT transaction_id, account_id, amount, pending_at, pending_at + INTERVAL 48 HOURS AS due_at,
    outcome, resolved_at
FROM pending_settlement
WHERE due_at < (SELECT max(ingested_at) FROM transactions_raw)
    AND (resolved_at IS NULL OR resolved_at > due_at)
