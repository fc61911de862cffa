SELECT account_id, customer_id, account_type, account_status, balance, currency,
    changed_at AS last_updated_at
FROM surviving_rows WHERE table_name = 'accounts'
