SELECT table_name, msg_partition, msg_offset, column_name,
    CASE WHEN a IS NULL THEN 'no_image' WHEN json_exists(a, column_name) THEN 'explicit_null'
         ELSE 'missing' END AS reason
FROM raw_events JOIN source_columns USING (table_name)
WHERE op IN ('r', 'c', 'u') AND required AND (a ->> column_name) IS NULL
