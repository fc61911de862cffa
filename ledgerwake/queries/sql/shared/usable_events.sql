-- The raw rows that can be placed in a key's timeline, repeats included.
SELECT *, (source_ts_ms, msg_offset, msg_partition, ingested_at) AS place
FROM raw_events
WHERE op IN ('r', 'c', 'u', 'd') AND source_ts_ms IS NOT NULL AND row_id IS NOT NULL
