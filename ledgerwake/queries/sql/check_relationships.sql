SELECT 'dim_accounts' AS model, 'customer_id' AS column_name, account_id AS row_id,
    customer_id AS missing_key
FROM dim_accounts ANTI JOIN dim_customers USING (customer_id) WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'fct_transactions', 'account_id', transaction_id, account_id
FROM fct_transactions ANTI JOIN dim_accounts USING (account_id) WHERE account_id IS NOT NULL
