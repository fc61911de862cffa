WITH compared AS (
    SELECT 'customers' AS table_name, s.customer_id AS source_id, m.customer_id AS mart_id,
        concat_ws(',',
            if(s.city IS DISTINCT FROM m.city, 'city', NULL),
            if(s.country IS DISTINCT FROM m.country, 'country', NULL),
            if(s.email IS DISTINCT FROM m.email, 'email', NULL),
            if(s.first_name IS DISTINCT FROM m.first_name, 'first_name', NULL),
            if(s.last_name IS DISTINCT FROM m.last_name, 'last_name', NULL),
            if(s.phone IS DISTINCT FROM m.phone, 'phone', NULL),
            if(s.state IS DISTINCT FROM m.state, 'state', NULL)) AS differing
    FROM src_customers s FULL JOIN dim_customers m ON m.customer_id = s.customer_id
    UNION ALL
    SELECT 'accounts', s.account_id, m.account_id,
        concat_ws(',',
            if(s.account_status IS DISTINCT FROM m.account_status, 'account_status', NULL),
            if(s.account_type IS DISTINCT FROM m.account_type, 'account_type', NULL),
            if(abs(s.balance - try_cast(m.balance::VARCHAR AS DECIMAL(35, 18))) < 0.005, NULL, 'balance'),
            if(s.currency IS DISTINCT FROM m.currency, 'currency', NULL),
            if(s.customer_id IS DISTINCT FROM m.customer_id, 'customer_id', NULL))
    FROM src_accounts s FULL JOIN dim_accounts m ON m.account_id = s.account_id
    UNION ALL
    SELECT 'transactions', s.transaction_id, m.transaction_id,
        concat_ws(',',
            if(s.account_id IS DISTINCT FROM m.account_id, 'account_id', NULL),
            if(abs(s.amount - try_cast(m.amount::VARCHAR AS DECIMAL(35, 18))) < 0.005, NULL, 'amount'),
            if(s.merchant IS DISTINCT FROM m.merchant, 'merchant', NULL),
            if(s.status IS DISTINCT FROM m.status, 'status', NULL),
            if(s.transaction_ts IS DISTINCT FROM m.transaction_ts, 'transaction_ts', NULL),
            if(s.transaction_type IS DISTINCT FROM m.transaction_type, 'transaction_type', NULL))
    FROM src_transactions s FULL JOIN fct_transactions m ON m.transaction_id = s.transaction_id
)
SELECT table_name, coalesce(source_id, mart_id) AS row_id,
    CASE WHEN mart_id IS NULL THEN 'only_in_source' WHEN source_id IS NULL THEN 'only_in_mart'
         WHEN differing <> '' THEN 'different' END AS finding,
    CASE WHEN finding = 'different' THEN differing END AS differing_columns
FROM compared WHERE row_id IS NOT NULL AND finding IS NOT NULL
