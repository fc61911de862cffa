SELECT table_name, msg_partition, msg_offset, ingested_at::DATE AS dt, op,
    coalesce(after_id, before_id) AS row_id, after_json, before_json, source_ts_ms, ingested_at
FROM typed_events WHERE stage = 5
