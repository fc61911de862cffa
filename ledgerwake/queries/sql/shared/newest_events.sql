-- For each stage as_of, every key's newest event that is visible by then and is no delete.
SELECT *
FROM typed_events JOIN range(1, 6) AS stages(as_of) ON stage <= as_of
WHERE op <> 'd'
QUALIFY row_number() OVER (
    PARTITION BY as_of, table_name, row_id
    ORDER BY source_ts_ms DESC NULLS FIRST, msg_offset DESC, msg_partition DESC, ingested_at DESC
) = 1
