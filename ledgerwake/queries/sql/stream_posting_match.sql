SELECT DISTINCT m.account_id, t.transaction_id, t.amount_money AS amount,
    m.balance_money AS balance_after, m.changed_at AS moved_at, t.changed_at AS booked_at
FROM raw_events m
JOIN raw_events t ON t.account_id = m.account_id AND t.amount_money = m.balance_money - m.before_money
    AND abs(t.source_ts_ms - m.source_ts_ms) <= 5000
WHERE m.table_name = 'accounts' AND m.op = 'u' AND m.balance_money <> m.before_money
    AND t.table_name = 'transactions' AND t.op = 'c' AND t.status = 'COMPLETED'
    AND t.transaction_id IS NOT NULL
