-- Every source row as a row image.
SELECT 'customers' AS table_name, customer_id AS row_id, to_json(r) AS image
FROM (
    SELECT * REPLACE (date_of_birth - DATE '1970-01-01' AS date_of_birth,
        epoch_us(created_at) AS created_at, epoch_us(updated_at) AS updated_at)
    FROM src_customers
) r
UNION ALL
SELECT 'accounts', account_id, to_json(r)
FROM (
    SELECT * REPLACE (epoch_us(opened_at) AS opened_at, epoch_us(updated_at) AS updated_at)
    FROM src_accounts
) r
UNION ALL
SELECT 'transactions', transaction_id, to_json(r)
FROM (SELECT * REPLACE (epoch_us(transaction_ts) AS transaction_ts) FROM src_transactions) r
