SELECT table_name, row_id, n.changed_at AS last_updated_at, e.changed_at AS deleted_at
FROM newest_events n JOIN clean_events e USING (table_name, row_id)
WHERE as_of = 3 AND e.op = 'd' AND e.next_op IS NULL
