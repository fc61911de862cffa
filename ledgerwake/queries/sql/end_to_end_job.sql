SELECT f.* EXCLUDE (as_of), a.account_type, a.account_status, a.balance,
    c.first_name || ' ' || c.last_name AS full_name
FROM rebuilt_facts f
LEFT JOIN newest_events a ON a.as_of = 5 AND a.table_name = 'accounts' AND a.row_id = f.account_id
LEFT JOIN newest_events c ON c.as_of = 5 AND c.table_name = 'customers' AND c.row_id = f.customer_id
WHERE f.as_of = 5
