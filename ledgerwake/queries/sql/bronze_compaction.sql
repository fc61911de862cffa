SELECT DISTINCT table_name, msg_partition, msg_offset, ingested_at, row_id, op, source_ts_ms
FROM raw_events
WHERE stage = 3 OR op IS NOT NULL
QUALIFY stage = 3 OR row_number() OVER (
    PARTITION BY table_name, stage = 3, row_id, op = 'd'
    ORDER BY source_ts_ms DESC NULLS FIRST, msg_offset DESC, msg_partition DESC, ingested_at DESC
) = 1
