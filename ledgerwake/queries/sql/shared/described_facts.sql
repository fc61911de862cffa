-- The fact with its money, its account's currency and type, and its customer's country.
SELECT f.*, try_cast(f.amount::VARCHAR AS DECIMAL(14, 2)) AS money,
    date_trunc('month', f.transaction_ts)::DATE AS txn_month, a.currency, a.account_type, c.country
FROM fct_transactions f
LEFT JOIN dim_accounts a ON a.account_id = f.account_id
LEFT JOIN dim_customers c ON c.customer_id = f.customer_id
