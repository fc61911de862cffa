WITH tested AS (
    SELECT sum(failures)::BIGINT AS failures FROM quality_report
), steps AS (
    SELECT unnest(['strict', 'warn']) AS gate, *, (SELECT failures > 0 FROM tested) AS failed
    FROM (
        SELECT 'dim_customers' AS step, count(*) AS n FROM dim_customers
        UNION ALL SELECT 'dim_accounts', count(*) FROM dim_accounts
        UNION ALL SELECT 'fct_transactions', count(*) FROM fct_transactions
        UNION ALL SELECT 'tests', failures FROM tested
        UNION ALL SELECT 'customers_snapshot', count(customer_id) FROM stg_customers
        UNION ALL SELECT 'accounts_snapshot', count(account_id) FROM stg_accounts
    )
)
SELECT gate, step,
    CASE WHEN failed AND step = 'tests' THEN 'failed'
         WHEN failed AND gate = 'strict' AND step LIKE '%snapshot' THEN 'skipped' ELSE 'ok' END AS outcome,
    CASE WHEN outcome <> 'skipped' THEN n END AS row_count
FROM steps
