WITH published AS (
    SELECT (as_of - 2)::INTEGER AS run_no, 'dim_' || table_name AS model, row_id,
        CASE table_name WHEN 'accounts' THEN customer_id END AS parent_id, changed_at
    FROM newest_events WHERE as_of IN (3, 4) AND table_name <> 'transactions'
    UNION ALL
    SELECT 1, 'fct_transactions', transaction_id, account_id, ingested_at FROM fct_transactions
    UNION ALL
    SELECT 2, 'fct_transactions', transaction_id, account_id, ingested_at
    FROM merged_facts WHERE built = 3
), tests AS (
    SELECT unnest([1, 2]) AS run_no, * FROM (VALUES
        ('dim_customers', 'customer_id', 'unique', NULL),
        ('dim_customers', 'customer_id', 'not_null', NULL),
        ('dim_accounts', 'account_id', 'unique', NULL),
        ('dim_accounts', 'account_id', 'not_null', NULL),
        ('dim_accounts', 'customer_id', 'relationships', 'dim_customers'),
        ('fct_transactions', 'transaction_id', 'unique', NULL),
        ('fct_transactions', 'transaction_id', 'not_null', NULL),
        ('fct_transactions', 'account_id', 'relationships', 'dim_accounts')
    ) AS t(model, column_name, check_name, parent)
), judged AS (
    SELECT t.*, p.model IS NOT NULL AS is_row, p.row_id, p.changed_at,
        p.parent_id IS NOT NULL AND q.row_id IS NULL AS is_orphan,
        count(*) OVER (PARTITION BY t.run_no, t.model, t.check_name, p.row_id) > 1 AS is_repeated
    FROM tests t
    LEFT JOIN published p ON p.run_no = t.run_no AND p.model = t.model
    LEFT JOIN published q ON q.run_no = t.run_no AND q.model = t.parent AND q.row_id = p.parent_id
)
SELECT run_no, model, column_name, check_name,
    CASE check_name
        WHEN 'unique' THEN count(DISTINCT row_id) FILTER (is_repeated)
        WHEN 'not_null' THEN count(*) FILTER (is_row AND row_id IS NULL)
        ELSE count(*) FILTER (is_orphan)
    END AS failures,
    failures = 0 AS passed,
    count(*) FILTER (is_row) AS model_rows,
    max(changed_at) AS newest_change
FROM judged
GROUP BY run_no, model, column_name, check_name
