-- Applies each key's requests one after another.
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, row_id ORDER BY request_id) AS step
    FROM keyed_requests
    JOIN (SELECT table_name, list(column_name) AS names FROM source_columns GROUP BY ALL) USING (table_name)
    WHERE row_id IS NOT NULL
), applied AS (
    SELECT table_name, row_id, 0::BIGINT AS step, NULL::VARCHAR AS op, NULL::VARCHAR AS was,
        image::VARCHAR AS image
    FROM steps LEFT JOIN source_images USING (table_name, row_id)
    WHERE step = 1
    UNION ALL
    SELECT s.table_name, s.row_id, s.step,
        CASE WHEN p.image IS NULL THEN CASE s.verb WHEN 'insert' THEN 'c' END
             ELSE CASE s.verb WHEN 'update' THEN 'u' WHEN 'delete' THEN 'd' END END AS emitted,
        p.image,
        CASE WHEN emitted IS NULL THEN p.image
             WHEN emitted <> 'd' THEN '{' || array_to_string([
                 '"' || name || '":' || coalesce(
                     CASE WHEN json_exists(s.doc, name) THEN json_extract(s.doc, name)
                          ELSE json_extract(p.image, name) END::VARCHAR, 'null')
                 FOR name IN s.names
             ], ',') || '}' END
    FROM applied p
    JOIN steps s ON s.table_name = p.table_name AND s.row_id = p.row_id AND s.step = p.step + 1
), emitted AS (
    SELECT *,
        epoch_us(requested_at) // 1000 AS ts_ms,
        CASE table_name WHEN 'customers' THEN 'email' WHEN 'accounts' THEN 'account_status'
             ELSE 'status' END AS state_name,
        [
            CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END
            FOR text IN [coalesce(was ->> 'balance', was ->> 'amount'),
                         coalesce(image ->> 'balance', image ->> 'amount')]
        ] AS monies
    FROM applied JOIN steps USING (table_name, row_id, step)
    WHERE op IS NOT NULL
)
SELECT request_id, 'banking.public.' || table_name AS topic, row_id, op, ts_ms,
    was ->> state_name AS before_state, image ->> state_name AS after_state,
    monies[1] AS before_money, monies[2] AS after_money,
    json_object('op', op, 'before', was::JSON, 'after', image::JSON, 'ts_ms', ts_ms)::VARCHAR AS msg_value
FROM emitted
