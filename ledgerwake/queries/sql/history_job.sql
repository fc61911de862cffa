SELECT run_no, name || '_snapshot' AS snapshot_name,
    (SELECT count(row_id) FROM newest_events n
     WHERE n.table_name = name AND n.as_of = least(run_no, 3)) AS staged_keys,
    count(*) FILTER (as_of = run_no AND is_first) AS new_keys,
    count(*) FILTER (as_of = run_no AND NOT is_first) AS changed_keys,
    count(row_id) AS total_versions,
    count(DISTINCT row_id) AS open_versions
FROM (SELECT unnest([1, 2, 3, 4]) AS run_no, name FROM (VALUES ('customers'), ('accounts')) AS t(name))
LEFT JOIN weekly_versions ON table_name = name AND as_of <= run_no
GROUP BY run_no, name
