WITH marked AS (
    SELECT *, coalesce(after_id, before_id) AS subject,
        coalesce(subject IN (
            SELECT row_id FROM clean_events WHERE table_name = 'customers' AND op = 'd' AND next_op IS NULL
        ), false) AS erased
    FROM raw_events WHERE table_name = 'customers'
), rewritten AS (
    SELECT *, CASE WHEN erased THEN [
        '{' || array_to_string([
            to_json(name)::VARCHAR || ':' || coalesce(
                CASE WHEN name IN ('customer_id', 'created_at', 'updated_at')
                     THEN json_extract(image, name)::VARCHAR END, 'null')
            FOR name IN json_keys(image)
        ], ',') || '}'
        FOR image IN [a, b]
    ] ELSE [a, b] END AS images
    FROM marked
)
SELECT msg_partition, msg_offset, ingested_at, op, source_ts_ms, subject AS customer_id, erased,
    if(erased, images[1], after_json) AS after_json, if(erased, images[2], before_json) AS before_json,
    images[1] ->> 'email' AS after_email, images[2] ->> 'email' AS before_email,
    coalesce(list_sum([
        len([kind FOR kind IN json_type(image, '$.*') IF kind <> 'NULL']) FOR image IN images
    ]), 0)::INTEGER AS filled_members
FROM rewritten
