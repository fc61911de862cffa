WITH totals AS (
    SELECT country, txn_month, lower(trim(merchant, ' ')) AS merchant_key,
        sum(-money)::DECIMAL(24, 2) AS spent, count(*) AS transactions,
        count(DISTINCT customer_id) AS customers
    FROM described_facts
    WHERE status = 'COMPLETED' AND money < 0 AND txn_month IS NOT NULL AND currency = 'USD'
        AND merchant_key <> ''
    GROUP BY 1, 2, 3
)
SELECT country, txn_month,
    (row_number() OVER (PARTITION BY country, txn_month ORDER BY spent DESC, merchant_key))::INTEGER AS place,
    merchant_key, spent, transactions, customers
FROM totals QUALIFY place <= 10
