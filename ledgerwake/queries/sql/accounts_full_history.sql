SELECT account_id, customer_id, account_type, account_status, balance, currency, seq,
    changed_at AS valid_from, next_at AS valid_to,
    CASE WHEN next_op = 'd' THEN 'delete' WHEN next_op IS NOT NULL THEN 'change' END AS closed_by
FROM clean_events WHERE table_name = 'accounts' AND op <> 'd'
