SELECT table_name, msg_partition,
    lag(msg_offset, 1, -1) OVER (PARTITION BY table_name, msg_partition ORDER BY msg_offset) + 1 AS first_missing,
    msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count, resumed_at
FROM (
    SELECT table_name, msg_partition, msg_offset, min(ingested_at) AS resumed_at
    FROM raw_events WHERE msg_offset >= 0 GROUP BY ALL
)
QUALIFY missing_count > 0
