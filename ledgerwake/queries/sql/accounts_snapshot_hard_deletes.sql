-- Walks each account through the three runs. open_since is the start of its open version, if any.
WITH RECURSIVE seen AS (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY known_at) AS run
    FROM (
        SELECT * FROM known_account_events WHERE known_at <> '2026-01-12'
        QUALIFY row_number() OVER (PARTITION BY known_at, row_id ORDER BY place DESC) = 1
    )
), walk AS (
    SELECT DISTINCT row_id, 0::BIGINT AS run, NULL::VARCHAR AS action, NULL::TIMESTAMP AS moment,
        NULL::TIMESTAMP AS open_since
    FROM seen
    UNION ALL
    SELECT s.row_id, s.run,
        CASE WHEN s.op = 'd' THEN CASE WHEN w.open_since IS NOT NULL THEN 'delete' END
             WHEN w.open_since IS NULL OR w.open_since < s.changed_at THEN 'change' END AS done,
        CASE done WHEN 'delete' THEN s.known_at WHEN 'change' THEN greatest(s.changed_at, w.moment)
             ELSE w.moment END AS done_at,
        CASE done WHEN 'delete' THEN NULL WHEN 'change' THEN done_at ELSE w.open_since END
    FROM walk w JOIN seen s ON s.row_id = w.row_id AND s.run = w.run + 1
)
SELECT account_id, customer_id, account_type, account_status, balance, currency,
    (count(*) FILTER (action = 'change') OVER runs)::INTEGER AS version_no,
    moment AS valid_from, lead(moment) OVER runs AS valid_to, lead(action) OVER runs AS closed_by
FROM walk JOIN seen USING (row_id, run)
WHERE action IS NOT NULL
WINDOW runs AS (PARTITION BY row_id ORDER BY run)
QUALIFY action = 'change'
