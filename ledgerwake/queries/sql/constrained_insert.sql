WITH screened AS (
    SELECT request_id, table_name, row_id, doc ->> 'email' AS email,
        try_cast(doc ->> if(table_name = 'accounts', 'customer_id', 'account_id') AS BIGINT) AS parent_id,
        CASE
            WHEN doc IS NULL THEN 'malformed'
            WHEN request_id IN (SELECT request_id FROM check_type_bounds) THEN 'type_bounds'
            WHEN request_id IN (SELECT request_id FROM check_accepted_values) THEN 'accepted_values'
            WHEN request_id IN (
                SELECT request_id FROM offered_values
                WHERE required AND (given OR NOT has_default) AND CASE kind
                    WHEN 'id' THEN try_cast(regexp_extract(text, '^[+-]?\d+$') AS BIGINT) IS NULL
                    WHEN 'money' THEN money IS NULL
                    WHEN 'time' THEN moment IS NULL
                    ELSE text IS NULL END
            ) THEN 'not_null'
        END AS verdict
    FROM keyed_requests WHERE verb = 'insert'
), keyed_customers AS (
    SELECT * REPLACE (coalesce(verdict, CASE
        WHEN row_id IN (SELECT customer_id FROM src_customers)
            OR request_id > min(request_id) OVER (PARTITION BY row_id, verdict) THEN 'duplicate_key'
    END) AS verdict)
    FROM screened WHERE table_name = 'customers'
), new_customers AS (
    SELECT * REPLACE (coalesce(verdict, CASE
        WHEN email IN (SELECT email FROM src_customers)
            OR request_id > min(request_id) OVER (PARTITION BY email, verdict) THEN 'duplicate_email'
    END) AS verdict)
    FROM keyed_customers
), owned_accounts AS (
    SELECT * REPLACE (coalesce(verdict, CASE WHEN parent_id NOT IN (
        SELECT customer_id FROM src_customers UNION SELECT row_id FROM new_customers WHERE verdict IS NULL
    ) THEN 'missing_parent' END) AS verdict)
    FROM screened WHERE table_name = 'accounts'
), new_accounts AS (
    SELECT * REPLACE (coalesce(verdict, CASE
        WHEN row_id IN (SELECT account_id FROM src_accounts)
            OR request_id > min(request_id) OVER (PARTITION BY row_id, verdict) THEN 'duplicate_key'
    END) AS verdict)
    FROM owned_accounts
), owned_transactions AS (
    SELECT * REPLACE (coalesce(verdict, CASE WHEN parent_id NOT IN (
        SELECT account_id FROM src_accounts UNION SELECT row_id FROM new_accounts WHERE verdict IS NULL
    ) THEN 'missing_parent' END) AS verdict)
    FROM screened WHERE table_name = 'transactions'
), new_transactions AS (
    SELECT * REPLACE (coalesce(verdict, CASE
        WHEN row_id IN (SELECT transaction_id FROM src_transactions)
            OR request_id > min(request_id) OVER (PARTITION BY row_id, verdict) THEN 'duplicate_key'
    END) AS verdict)
    FROM owned_transactions
)
SELECT request_id, table_name, row_id, coalesce(verdict, 'accepted') AS verdict
FROM (FROM new_customers UNION ALL FROM new_accounts UNION ALL FROM new_transactions)
