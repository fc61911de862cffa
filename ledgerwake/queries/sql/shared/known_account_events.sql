-- For some moments, the distinct account changes that had arrived by then.
SELECT *
FROM usable_events
JOIN (VALUES (TIMESTAMP '2026-01-08'), ('2026-01-12'), ('2026-01-15'), ('2026-01-21')) AS m(known_at)
    ON ingested_at < known_at
WHERE table_name = 'accounts'
QUALIFY row_number() OVER (
    PARTITION BY known_at, op, source_ts_ms, after_json, before_json ORDER BY place
) = 1
