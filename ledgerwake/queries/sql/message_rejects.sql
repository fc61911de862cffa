SELECT topic, msg_partition, msg_offset, reason, octet_length(msg_value)::INTEGER AS value_bytes
FROM decoded_messages WHERE reason IS NOT NULL
