-- The versions that three weekly snapshots open; as_of is the run that opened one.
WITH opened AS (
    SELECT *, row_number() OVER runs = 1 AS is_first
    FROM newest_events
    WHERE as_of <= 3 AND row_id IS NOT NULL AND table_name <> 'transactions'
    WINDOW runs AS (PARTITION BY table_name, row_id ORDER BY as_of)
    QUALIFY is_first OR changed_at > lag(changed_at) OVER runs
)
SELECT *,
    md5(row_id || '|' || source_ts_ms) AS scd_id,
    lead(changed_at) OVER (PARTITION BY table_name, row_id ORDER BY as_of) AS valid_to
FROM opened
