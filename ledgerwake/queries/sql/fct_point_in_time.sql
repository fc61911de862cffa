WITH spans AS (
    SELECT *,
        CASE WHEN seq = 1 AND op = 'r' THEN '-infinity' ELSE changed_at END AS since,
        coalesce(next_at, 'infinity') AS until
    FROM clean_events WHERE op <> 'd' AND table_name <> 'transactions'
)
SELECT f.transaction_id, f.account_id, f.transaction_ts, f.amount,
    f.customer_id AS current_customer_id, x.customer_id AS customer_id_then,
    x.account_status AS account_status_then, x.balance AS balance_then, c.country AS country_then
FROM fct_transactions f
LEFT JOIN spans x ON x.table_name = 'accounts' AND x.row_id = f.account_id
    AND f.transaction_ts >= x.since AND f.transaction_ts < x.until
LEFT JOIN spans c ON c.table_name = 'customers' AND c.row_id = x.customer_id
    AND f.transaction_ts >= c.since AND f.transaction_ts < c.until
