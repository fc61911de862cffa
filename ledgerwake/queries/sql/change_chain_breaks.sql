WITH chained AS (
    SELECT *, lag(op) OVER timeline AS prior_op, lag(balance) OVER timeline AS expected_balance,
        lag((customer_id, account_type, account_status, balance, currency)) OVER timeline
            IS DISTINCT FROM (before_customer_id, b ->> 'account_type', b ->> 'account_status',
                              before_balance, b ->> 'currency') AS differs
    FROM clean_events WHERE table_name = 'accounts'
    WINDOW timeline AS (PARTITION BY row_id ORDER BY seq)
)
SELECT row_id AS account_id, seq, op, changed_at,
    CASE WHEN op IN ('u', 'd') AND seq = 1 THEN 'no_start'
         WHEN op IN ('u', 'd') AND prior_op = 'd' THEN 'after_delete'
         WHEN op = 'c' AND prior_op IN ('r', 'c', 'u') THEN 'second_insert'
         WHEN op IN ('u', 'd') AND differs THEN 'mismatch' END AS break_kind,
    expected_balance, before_balance AS found_balance
FROM chained WHERE break_kind IS NOT NULL
