SELECT posting_id, account_id, transaction_type, delta AS amount, merchant, 'COMPLETED' AS status,
    posted_at AS transaction_ts,
    (balance + sum(delta) OVER so_far - delta)::DECIMAL(24, 2) AS balance_before,
    (balance + sum(delta) OVER so_far)::DECIMAL(24, 2) AS balance_after
FROM (SELECT DISTINCT * FROM postings WHERE delta IS NOT NULL) JOIN src_accounts USING (account_id)
WINDOW so_far AS (PARTITION BY account_id ORDER BY posted_at, posting_id)
