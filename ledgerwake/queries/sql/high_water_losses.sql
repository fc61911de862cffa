SELECT transaction_id, count(*) FILTER (skipped) AS skipped_events,
    count(*) FILTER (NOT skipped) AS merged_events,
    max(source_ts_ms) FILTER (skipped) AS newest_skipped_ms,
    max(source_ts_ms) FILTER (NOT skipped) AS newest_merged_ms,
    CASE WHEN merged_events = 0 THEN 'missing' WHEN newest_skipped_ms > newest_merged_ms THEN 'stale'
         ELSE 'harmless' END AS effect
FROM (SELECT *, coalesce(source_ts_ms <= mark_ms, false) AS skipped FROM marked_events)
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING skipped_events > 0
