SELECT transaction_ts::DATE AS txn_date, transaction_type, status, count(*) AS transactions,
    coalesce(sum(amount_money), 0)::DECIMAL(24, 2) AS total_amount
FROM surviving_rows WHERE table_name = 'transactions' GROUP BY ALL
