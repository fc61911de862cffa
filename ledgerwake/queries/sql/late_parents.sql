WITH needed AS (
    SELECT if(table_name = 'accounts', 'customers', 'accounts') AS parent_table,
        if(table_name = 'accounts', customer_id, account_id) AS parent_id, min(ingested_at) AS needed_at
    FROM raw_events WHERE table_name <> 'customers' AND op <> 'd' AND parent_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT needed.*, min(ingested_at) AS arrived_at,
    epoch_us(arrived_at) // 1000 - epoch_us(needed_at) // 1000 AS wait_ms
FROM needed LEFT JOIN raw_events ON table_name = parent_table AND row_id = parent_id AND op <> 'd'
GROUP BY parent_table, parent_id, needed_at
HAVING arrived_at IS NULL OR arrived_at > needed_at
