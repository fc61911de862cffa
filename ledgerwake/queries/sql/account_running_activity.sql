SELECT transaction_id, account_id, transaction_ts, money AS amount,
    row_number() OVER so_far AS line_no, (sum(money) OVER so_far)::DECIMAL(24, 2) AS running_net,
    count(*) OVER last_day AS count_24h, (sum(abs(money)) OVER last_day)::DECIMAL(24, 2) AS volume_24h
FROM described_facts
WHERE status = 'COMPLETED' AND transaction_id IS NOT NULL AND account_id IS NOT NULL
    AND transaction_ts IS NOT NULL AND money IS NOT NULL
WINDOW so_far AS (PARTITION BY account_id ORDER BY transaction_ts, transaction_id),
    last_day AS (PARTITION BY account_id ORDER BY epoch_us(transaction_ts)
                 RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
