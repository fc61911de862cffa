SELECT customer_id, first_name, last_name, email, phone, city, state, country, seq,
    changed_at AS valid_from, next_at AS valid_to, next_at IS NULL AS is_current
FROM clean_events WHERE table_name = 'customers' AND op <> 'd'
