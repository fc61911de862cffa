WITH counted AS (
    SELECT row_id, op, seq, balance, changed_at,
        lead(op) OVER timeline AS then_op, lead(changed_at) OVER timeline AS then_at,
        count(*) FILTER (op = 'd' OR balance >= 0) OVER timeline AS island
    FROM clean_events
    WHERE table_name = 'accounts' AND (op = 'd' OR balance IS NOT NULL)
    WINDOW timeline AS (PARTITION BY row_id ORDER BY seq)
)
SELECT row_id AS account_id,
    (row_number() OVER (PARTITION BY row_id ORDER BY island))::INTEGER AS episode_no,
    min(changed_at) AS started_at, last(then_at ORDER BY seq) AS ended_at, count(*) AS event_count,
    min(balance) AS lowest_balance,
    CASE WHEN ended_at IS NULL THEN 'open' WHEN last(then_op ORDER BY seq) = 'd' THEN 'deleted'
         ELSE 'recovered' END AS outcome
FROM counted WHERE op <> 'd' AND balance < 0
GROUP BY row_id, island
