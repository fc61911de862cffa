SELECT request_id, table_name, column_name,
    CASE WHEN json_kind = 'VARCHAR' AND length(text) > max_length THEN 'too_long'
         WHEN kind = 'money' AND NOT is_number THEN 'not_numeric'
         WHEN kind = 'money' AND is_number AND money IS NULL THEN 'out_of_range' END AS reason,
    CASE WHEN kind = 'text' THEN length(text)::INTEGER END AS actual_length
FROM offered_values WHERE reason IS NOT NULL
