SELECT run_no, table_name, msg_partition, count(*) AS records,
    count(DISTINCT msg_offset) AS distinct_offsets,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM decoded_messages
JOIN (VALUES (1), (2), (3)) AS runs(run_no) ON run_no > 1 OR ingested_at < '2026-01-27'
WHERE reason IS NULL
GROUP BY ALL
