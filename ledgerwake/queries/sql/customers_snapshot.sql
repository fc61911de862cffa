SELECT customer_id, first_name, last_name, email, phone, city, state, country,
    changed_at AS last_updated_at, scd_id, changed_at AS updated_at, changed_at AS valid_from, valid_to
FROM weekly_versions WHERE table_name = 'customers'
