SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email,
    phone, city, state, country, changed_at AS last_updated_at, stage AS batch_no
FROM newest_events WHERE table_name = 'customers' AND as_of = 3
