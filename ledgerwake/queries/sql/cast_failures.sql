SELECT table_name, column_name AS field_name, a ->> column_name AS bad_value,
    count(*) AS occurrences, min(ingested_at) AS first_seen
FROM raw_events JOIN source_columns USING (table_name)
WHERE op <> 'd' AND bad_value IS NOT NULL
    AND CASE column_name
        WHEN 'customer_id' THEN customer_id IS NULL
        WHEN 'account_id' THEN account_id IS NULL
        WHEN 'transaction_id' THEN transaction_id IS NULL
        WHEN 'balance' THEN balance IS NULL
        WHEN 'amount' THEN amount IS NULL
        WHEN 'transaction_ts' THEN transaction_ts IS NULL
    END
GROUP BY 1, 2, 3
