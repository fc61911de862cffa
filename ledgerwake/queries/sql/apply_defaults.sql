WITH filled AS (
    SELECT * REPLACE (CASE WHEN given THEN moment ELSE requested_at END AS moment)
    FROM offered_values WHERE verb = 'insert' AND has_default
)
SELECT request_id, table_name,
    max(if(given, text, 'ACTIVE')) FILTER (column_name = 'account_status') AS account_status,
    max(if(given, money, 0)) FILTER (column_name = 'balance') AS balance,
    max(if(given, text, 'USD')) FILTER (column_name = 'currency') AS currency,
    max(if(given, text, 'COMPLETED')) FILTER (column_name = 'status') AS status,
    max(moment) FILTER (column_name = 'created_at') AS created_at,
    max(moment) FILTER (column_name = 'opened_at') AS opened_at,
    max(moment) FILTER (column_name = 'updated_at') AS updated_at,
    max(moment) FILTER (column_name = 'transaction_ts') AS transaction_ts,
    coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (NOT given), '') AS defaulted
FROM filled GROUP BY ALL
