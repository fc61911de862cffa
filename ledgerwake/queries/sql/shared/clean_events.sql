-- Each change once, numbered within its key, with the op and time of the next.
WITH deliveries AS (
    SELECT *, count(*) OVER same AS copies
    FROM usable_events
    WINDOW same AS (PARTITION BY table_name, op, source_ts_ms, after_json, before_json)
    QUALIFY row_number() OVER (same ORDER BY place) = 1
)
SELECT *,
    row_number() OVER timeline AS seq,
    lead(op) OVER timeline AS next_op,
    lead(changed_at) OVER timeline AS next_at
FROM deliveries
WINDOW timeline AS (PARTITION BY table_name, row_id ORDER BY place)
