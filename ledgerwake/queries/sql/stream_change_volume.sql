SELECT table_name,
    time_bucket(INTERVAL 30 MINUTES, make_timestamp(source_ts_ms * 1000)) AS window_start,
    count(*) AS messages, count(*) FILTER (op IN ('c', 'r')) AS inserts,
    count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
    messages - inserts - updates - deletes AS others, max(delay_ms) AS max_delay_ms,
    count(*) FILTER (delay_ms > 1800000) AS late_messages
FROM (SELECT *, epoch_us(ingested_at) // 1000 - source_ts_ms AS delay_ms FROM decoded_messages)
WHERE reason IS NULL AND source_ts_ms IS NOT NULL
GROUP BY 1, 2
