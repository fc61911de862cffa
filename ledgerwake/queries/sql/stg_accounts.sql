SELECT account_id, customer_id, account_type, account_status, balance, currency,
    changed_at AS last_updated_at
FROM newest_events WHERE table_name = 'accounts' AND as_of = 3
