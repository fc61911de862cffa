WITH counted AS (
    SELECT t.table_name, count(DISTINCT file_path) AS files,
        (SELECT count(*) FROM raw_events r WHERE r.table_name = t.table_name) AS rows_before,
        count(*) FILTER (outcome = 'loaded') AS rows_loaded,
        count(*) FILTER (outcome = 'rejected') AS rows_rejected
    FROM (VALUES ('customers'), ('accounts'), ('transactions')) AS t(table_name)
    LEFT JOIN decoded_lines l ON l.table_name = t.table_name AND dt = '2026-01-22'
    GROUP BY t.table_name
)
SELECT *, rows_before + rows_loaded AS rows_after FROM counted
