SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email,
    phone, city, state, country, last_updated_at
FROM stg_customers
