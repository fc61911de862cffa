SELECT transaction_id, account_id, f.customer_id AS old_customer_id, a.customer_id AS new_customer_id,
    CASE WHEN f.customer_id IS NULL THEN 'filled' ELSE 'reassigned' END AS reason
FROM rebuilt_facts f JOIN stg_accounts a USING (account_id)
WHERE as_of = 2 AND a.customer_id IS NOT NULL AND f.customer_id IS DISTINCT FROM a.customer_id
