WITH moves AS (
    SELECT account_id, balance_money - before_money AS delta,
        NOT EXISTS (
            SELECT 1 FROM clean_events t
            WHERE t.table_name = 'transactions' AND t.op = 'c' AND t.status = 'COMPLETED'
                AND t.account_id = m.account_id AND t.amount_money = m.balance_money - m.before_money
                AND abs(t.source_ts_ms - m.source_ts_ms) <= 5000
        ) AS unexplained
    FROM clean_events m
    WHERE table_name = 'accounts' AND op = 'u' AND balance_money <> before_money
)
SELECT account_id, count(*) AS moves, sum(delta)::DECIMAL(24, 2) AS net_moved,
    count(*) FILTER (unexplained) AS unexplained_moves,
    coalesce(sum(delta) FILTER (unexplained), 0)::DECIMAL(24, 2) AS unexplained_net
FROM moves GROUP BY account_id
