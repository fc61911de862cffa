SELECT file_path, table_name, dt,
    count(*) FILTER (outcome <> 'blank') AS rows_parsed,
    count(*) FILTER (outcome = 'loaded') AS rows_loaded,
    count(*) FILTER (outcome = 'rejected') AS errors_seen,
    arg_min(line_text, line_no) FILTER (outcome = 'rejected') AS first_error,
    CASE WHEN errors_seen = 0 THEN 'LOADED' WHEN rows_loaded = 0 THEN 'LOAD_FAILED'
         ELSE 'PARTIALLY_LOADED' END AS status
FROM decoded_lines
GROUP BY file_path, table_name, dt
