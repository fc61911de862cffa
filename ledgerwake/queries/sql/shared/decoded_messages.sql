-- Every message with the fields of its envelope and the reason, if any, not to land it.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS text FROM cdc_messages
), parsed AS (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM texts
), opened AS (
    SELECT *,
        CASE WHEN json_exists(doc, '$.payload') THEN (doc -> '$.payload')::VARCHAR ELSE doc END AS envelope
    FROM parsed
)
SELECT topic, msg_partition, msg_offset, msg_value,
    CASE
        WHEN topic NOT IN ('banking.public.customers', 'banking.public.accounts',
                           'banking.public.transactions') THEN 'foreign_topic'
        WHEN msg_value IS NULL OR text = '' OR json_type(doc) = 'NULL' THEN 'tombstone'
        WHEN text IS NULL THEN 'bad_encoding'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload'
    END AS reason,
    split_part(topic, '.', -1) AS table_name,
    envelope ->> '$.op' AS op,
    nullif((envelope -> '$.after')::VARCHAR, 'null') AS after_json,
    nullif((envelope -> '$.before')::VARCHAR, 'null') AS before_json,
    try_cast(regexp_extract(envelope ->> '$.ts_ms', '^[+-]?\d+$') AS BIGINT) AS source_ts_ms,
    msg_ts AS ingested_at
FROM opened
