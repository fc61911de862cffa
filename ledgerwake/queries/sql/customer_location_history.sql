WITH islands AS (
    SELECT *, seq - row_number() OVER (PARTITION BY row_id, city, state, country ORDER BY seq) AS island
    FROM clean_events WHERE table_name = 'customers' AND op <> 'd'
)
SELECT customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY min(seq)))::INTEGER AS version_no,
    city, state, country, min(changed_at) AS valid_from, last(next_at ORDER BY seq) AS valid_to,
    count(*) AS event_count
FROM islands
GROUP BY customer_id, city, state, country, island
