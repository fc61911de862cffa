SELECT request_id, table_name, column_name, text AS bad_value
FROM offered_values WHERE NOT list_contains(allowed, text)
