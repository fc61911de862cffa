SELECT c.customer_id,
    CASE WHEN o.row_id IS NULL THEN 'new' WHEN o.changed_at < c.last_updated_at THEN 'changed'
         ELSE 'unchanged' END AS change_kind,
    o.changed_at AS valid_from, c.last_updated_at,
    CASE WHEN o.row_id IS NOT NULL THEN
        [c.first_name, c.last_name, c.email, c.phone, c.city, c.state, c.country] IS DISTINCT FROM
        [o.first_name, o.last_name, o.email, o.phone, o.city, o.state, o.country] END AS attributes_differ
FROM stg_customers c
LEFT JOIN newest_events o ON o.table_name = 'customers' AND o.as_of = 2 AND o.row_id = c.customer_id
WHERE c.customer_id IS NOT NULL
