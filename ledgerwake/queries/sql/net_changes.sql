WITH states AS (
    SELECT moment, account_id,
        struct_pack(customer_id, account_type, account_status, balance, currency) AS s
    FROM accounts_full_history
    JOIN (VALUES (TIMESTAMP '2026-01-08'), ('2026-01-15')) AS m(moment)
        ON valid_from < moment AND (valid_to IS NULL OR valid_to >= moment)
), ends AS (
    SELECT account_id, any_value(s) FILTER (moment = '2026-01-08') AS o,
        any_value(s) FILTER (moment = '2026-01-15') AS n
    FROM states GROUP BY account_id
)
SELECT account_id, CASE WHEN o IS NULL THEN 'c' WHEN n IS NULL THEN 'd' ELSE 'u' END AS net_op,
    o.customer_id AS old_customer_id, n.customer_id AS new_customer_id,
    o.account_status AS old_account_status, n.account_status AS new_account_status,
    o.balance AS old_balance, n.balance AS new_balance,
    (SELECT count(*) FROM clean_events e
     WHERE table_name = 'accounts' AND e.row_id = ends.account_id
        AND changed_at >= '2026-01-08' AND changed_at < '2026-01-15') AS event_count
FROM ends WHERE o IS DISTINCT FROM n
