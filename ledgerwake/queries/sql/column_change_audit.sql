SELECT customer_id, seq, changed_at, column_name, b ->> column_name AS old_value,
    a ->> column_name AS new_value
FROM clean_events JOIN source_columns USING (table_name)
WHERE table_name = 'customers' AND op = 'u' AND b IS NOT NULL AND kind IN ('text', 'date')
    AND old_value IS DISTINCT FROM new_value
