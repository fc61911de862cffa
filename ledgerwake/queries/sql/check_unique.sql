SELECT *, count(*) AS occurrences
FROM (
    SELECT 'stg_transactions' AS model, 'transaction_id' AS column_name,
        transaction_id::VARCHAR AS key_value
    FROM stg_transactions
    UNION ALL SELECT 'stg_customers', 'email', email FROM stg_customers
)
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
