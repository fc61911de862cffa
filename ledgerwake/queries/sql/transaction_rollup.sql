SELECT (4 - bit_count(grouping(currency, txn_month, country, account_type)))::INTEGER AS depth,
    currency, txn_month, country, account_type, count(*) AS transactions,
    count(*) FILTER (status = 'FAILED') AS failed, count(DISTINCT customer_id) AS customers,
    coalesce(sum(money) FILTER (status = 'COMPLETED' AND money > 0), 0)::DECIMAL(24, 2) AS inflow,
    coalesce(sum(money) FILTER (status = 'COMPLETED' AND money < 0), 0)::DECIMAL(24, 2) AS outflow
FROM described_facts
GROUP BY currency, ROLLUP (txn_month, country, account_type)
