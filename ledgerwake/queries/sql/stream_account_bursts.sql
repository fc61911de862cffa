WITH inserts AS (
    SELECT DISTINCT account_id, transaction_id, changed_at, amount, amount_money
    FROM usable_events WHERE table_name = 'transactions' AND op = 'c' AND account_id IS NOT NULL
), gaps AS (
    SELECT *, changed_at - lag(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at) AS gap
    FROM inserts
), numbered AS (
    SELECT *,
        count(*) FILTER (gap >= INTERVAL 5 MINUTES) OVER (PARTITION BY account_id ORDER BY changed_at) AS burst
    FROM gaps
)
SELECT account_id, min(changed_at) AS started_at, max(changed_at) AS ended_at,
    count(*) AS transactions, coalesce(sum(abs(amount_money)), 0)::DECIMAL(24, 2) AS volume
FROM numbered GROUP BY account_id, burst HAVING count(*) >= 5
