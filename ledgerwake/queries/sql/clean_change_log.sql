SELECT table_name, row_id, seq, op, changed_at, msg_partition, msg_offset, copies FROM clean_events
