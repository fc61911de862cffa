SELECT DISTINCT row_id AS transaction_id, op, source_ts_ms, after_json, before_json
FROM raw_events WHERE table_name = 'transactions' AND op IS NOT NULL AND source_ts_ms IS NOT NULL
