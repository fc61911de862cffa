SELECT account_id, customer_id, account_type, account_status, balance, currency,
    changed_at AS last_updated_at, scd_id, changed_at AS updated_at, changed_at AS valid_from, valid_to
FROM weekly_versions WHERE table_name = 'accounts'
