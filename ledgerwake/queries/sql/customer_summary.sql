WITH holdings AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (account_status = 'ACTIVE') AS active,
        sum(try_cast(balance::VARCHAR AS DECIMAL(14, 2))) FILTER (currency = 'USD') AS usd
    FROM dim_accounts GROUP BY customer_id
), activity AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (status = 'PENDING') AS waiting,
        sum(money) FILTER (status = 'COMPLETED' AND currency = 'USD') AS usd,
        max(transaction_ts) FILTER (status = 'COMPLETED') AS last_completed_at
    FROM described_facts GROUP BY customer_id
)
SELECT customer_id, full_name, coalesce(h.n, 0) AS accounts, coalesce(active, 0) AS active_accounts,
    coalesce(h.usd, 0)::DECIMAL(24, 2) AS usd_balance, coalesce(t.n, 0) AS transactions,
    coalesce(waiting, 0) AS pending, coalesce(t.usd, 0)::DECIMAL(24, 2) AS usd_net,
    last_completed_at, coalesce(last_completed_at < '2026-01-01', true) AS dormant
FROM dim_customers LEFT JOIN holdings h USING (customer_id) LEFT JOIN activity t USING (customer_id)
WHERE customer_id IS NOT NULL
