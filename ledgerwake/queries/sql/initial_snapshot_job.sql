SELECT 'banking.public.' || table_name AS topic, row_id,
    json_object(rtrim(table_name, 's') || '_id', row_id)::VARCHAR AS msg_key,
    json_object('op', 'r', 'before', NULL, 'after', image, 'ts_ms', 1769644800000)::VARCHAR AS msg_value,
    len(json_keys(image))::INTEGER AS field_count,
    len([kind FOR kind IN json_type(image, '$.*') IF kind = 'NULL'])::INTEGER AS null_count,
    coalesce(image ->> 'balance', image ->> 'amount')::DOUBLE AS money,
    (image ->> 'date_of_birth')::INTEGER AS birth_days,
    coalesce(image ->> 'updated_at', image ->> 'transaction_ts')::BIGINT AS row_time_us
FROM source_images
