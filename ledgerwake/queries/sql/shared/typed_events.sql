-- Every event anywhere on its way, with typed fields. stage tells when it becomes visible:
-- 1, 2 and 3 are the weeks of the raw tables, 4 the landing files and 5 the topics.
WITH loaded AS (
    SELECT 'customers' AS table_name, * FROM customers_raw
    UNION ALL SELECT 'accounts', * FROM accounts_raw
    UNION ALL SELECT 'transactions', * FROM transactions_raw
), everywhere AS (
    SELECT *,
        CASE WHEN ingested_at < '2026-01-08' THEN 1 WHEN ingested_at < '2026-01-15' THEN 2 ELSE 3 END AS stage
    FROM loaded
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_no, line_text, landed_at, dt, outcome), 4 AS stage
    FROM decoded_lines WHERE outcome = 'loaded'
    UNION ALL BY NAME
    SELECT * EXCLUDE (topic, msg_value, reason), 5 AS stage
    FROM decoded_messages WHERE reason IS NULL
), images AS (
    SELECT *,
        '$.' || rtrim(table_name, 's') || '_id' AS key_path,
        CASE WHEN json_valid(after_json) AND regexp_matches(after_json, '^\s*\{') THEN after_json END AS a,
        CASE WHEN json_valid(before_json) AND regexp_matches(before_json, '^\s*\{') THEN before_json END AS b
    FROM everywhere
)
SELECT * EXCLUDE (key_path),
    make_timestamp(source_ts_ms * 1000) AS changed_at,
    try_cast(regexp_extract(a ->> key_path, '^[+-]?\d+$') AS BIGINT) AS after_id,
    try_cast(regexp_extract(b ->> key_path, '^[+-]?\d+$') AS BIGINT) AS before_id,
    CASE WHEN op = 'd' THEN before_id ELSE after_id END AS row_id,
    try_cast(regexp_extract(a ->> '$.customer_id', '^[+-]?\d+$') AS BIGINT) AS customer_id,
    try_cast(regexp_extract(a ->> '$.account_id', '^[+-]?\d+$') AS BIGINT) AS account_id,
    try_cast(regexp_extract(a ->> '$.transaction_id', '^[+-]?\d+$') AS BIGINT) AS transaction_id,
    try_cast(regexp_extract(b ->> '$.customer_id', '^[+-]?\d+$') AS BIGINT) AS before_customer_id,
    a ->> '$.first_name' AS first_name,
    a ->> '$.last_name' AS last_name,
    a ->> '$.email' AS email,
    a ->> '$.phone' AS phone,
    a ->> '$.city' AS city,
    a ->> '$.state' AS state,
    a ->> '$.country' AS country,
    a ->> '$.account_type' AS account_type,
    a ->> '$.account_status' AS account_status,
    a ->> '$.currency' AS currency,
    a ->> '$.transaction_type' AS transaction_type,
    a ->> '$.merchant' AS merchant,
    a ->> '$.status' AS status,
    numbers[1] AS balance,
    numbers[2] AS before_balance,
    numbers[3] AS amount,
    try_cast(balance::VARCHAR AS DECIMAL(14, 2)) AS balance_money,
    try_cast(before_balance::VARCHAR AS DECIMAL(14, 2)) AS before_money,
    try_cast(amount::VARCHAR AS DECIMAL(14, 2)) AS amount_money,
    CASE
        WHEN ticks < 31536000000 THEN make_timestamp((ticks * 1000000)::BIGINT)
        WHEN ticks < 31536000000000 THEN make_timestamp((ticks * 1000)::BIGINT)
        WHEN ticks < 31536000000000000 THEN make_timestamp(ticks::BIGINT)
        WHEN ticks < 253402300800000000000 THEN make_timestamp((ticks // 1000)::BIGINT)
        ELSE try_cast(regexp_extract(a ->> '$.transaction_ts',
            '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$') AS TIMESTAMP)
    END AS transaction_ts
FROM (
    SELECT *,
        try_cast(regexp_extract(a ->> '$.transaction_ts', '^\d+$') AS HUGEINT) AS ticks,
        [
            CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END
            FOR text IN [a ->> '$.balance', b ->> '$.balance', a ->> '$.amount']
        ] AS numbers
    FROM images
)
