WITH actual AS (
    SELECT * FROM accounts_full_history
    WHERE valid_from < '2026-01-12' AND (valid_to IS NULL OR valid_to >= '2026-01-12')
), known AS (
    SELECT * FROM known_account_events WHERE known_at = '2026-01-12' AND changed_at < known_at
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY place DESC) = 1 AND op <> 'd'
)
SELECT coalesce(x.account_id, k.account_id) AS account_id, x.account_id IS NOT NULL AS existed,
    x.customer_id, x.account_status, x.balance, k.account_id IS NOT NULL AS was_known,
    k.account_status AS known_status, k.balance AS known_balance,
    existed <> was_known OR x.account_status IS DISTINCT FROM k.account_status
        OR x.balance IS DISTINCT FROM k.balance AS restated
FROM actual x FULL JOIN known k ON k.account_id = x.account_id
