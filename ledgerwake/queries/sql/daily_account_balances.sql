WITH closings AS (
    SELECT *, midnight::DATE - 1 AS balance_date
    FROM accounts_full_history
    JOIN generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-01-21', INTERVAL 1 DAY) AS m(midnight)
        ON valid_from < midnight AND coalesce(valid_to, 'infinity') >= midnight
), activity AS (
    SELECT row_id AS account_id, changed_at::DATE AS balance_date, min(balance) AS low,
        max(balance) AS high, count(*) AS n
    FROM clean_events WHERE table_name = 'accounts' GROUP BY 1, 2
)
SELECT c.account_id, c.balance_date, c.customer_id, c.account_status, c.currency,
    c.balance AS closing_balance, least(low, eve.balance) AS low_balance,
    greatest(high, eve.balance) AS high_balance, coalesce(n, 0) AS event_count
FROM closings c
LEFT JOIN activity USING (account_id, balance_date)
LEFT JOIN closings eve ON eve.account_id = c.account_id AND eve.balance_date = c.balance_date - 1
WHERE c.balance_date >= '2026-01-01'
