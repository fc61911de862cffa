-- Every landing line of the three tables, with its fields and what a load does with it.
WITH parsed AS (
    SELECT *,
        CASE WHEN json_valid(line_text) THEN line_text END AS doc
    FROM landing_lines
    WHERE regexp_matches(file_path, '^(customers|accounts|transactions)/')
)
SELECT file_path, line_no, line_text, landed_at,
    split_part(file_path, '/', 1) AS table_name,
    try_cast(regexp_extract(file_path, '^\w+/dt=(\d{4}-\d\d-\d\d)/', 1) AS DATE) AS dt,
    CASE WHEN json_type(doc) = 'OBJECT' THEN 'loaded'
         WHEN regexp_full_match(line_text, '[\s\pZ]*') THEN 'blank' ELSE 'rejected' END AS outcome,
    try_cast(regexp_extract(doc ->> '$.partition', '^[+-]?\d+$') AS INTEGER) AS msg_partition,
    try_cast(regexp_extract(doc ->> '$.offset', '^[+-]?\d+$') AS BIGINT) AS msg_offset,
    doc ->> '$.op' AS op,
    nullif((doc -> '$.after')::VARCHAR, 'null') AS after_json,
    nullif((doc -> '$.before')::VARCHAR, 'null') AS before_json,
    try_cast(regexp_extract(doc ->> '$.source_ts_ms', '^[+-]?\d+$') AS BIGINT) AS source_ts_ms,
    make_timestamp(epoch_us(try_cast(doc ->> '$.ingested_at' AS TIMESTAMPTZ))) AS ingested_at
FROM parsed
