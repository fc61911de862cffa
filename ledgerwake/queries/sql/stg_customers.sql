SELECT customer_id, first_name, last_name, email, phone, city, state, country,
    changed_at AS last_updated_at
FROM newest_events WHERE table_name = 'customers' AND as_of = 3
