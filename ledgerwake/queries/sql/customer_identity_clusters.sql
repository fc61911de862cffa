WITH RECURSIVE contacts AS (
    SELECT DISTINCT customer_id, unnest([
        CASE WHEN contains(email, '@') THEN lower(trim(email, ' ')) END,
        nullif(regexp_extract(regexp_replace(phone, '[^0-9]', '', 'g'), '\d{7,}'), '')
    ]) AS contact
    FROM raw_events WHERE table_name = 'customers' AND op <> 'd' AND customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT x.customer_id AS one, y.customer_id AS other
    FROM contacts x JOIN contacts y USING (contact)
), reachable AS (
    SELECT customer_id, customer_id AS origin FROM contacts
    UNION
    SELECT other, origin FROM reachable JOIN links ON one = customer_id WHERE origin < other
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reachable GROUP BY customer_id
