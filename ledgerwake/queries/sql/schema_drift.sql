WITH members AS (
    SELECT table_name, ingested_at, unnest(json_keys(a)) AS field_name,
        unnest(json_type(a, '$.*')) AS found
    FROM raw_events
)
SELECT m.table_name, field_name,
    CASE WHEN found = 'VARCHAR' THEN 'string'
         WHEN found IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(found) ELSE 'number' END AS json_type,
    count(*) AS occurrences, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
    c.column_name IS NOT NULL AS declared
FROM members m
LEFT JOIN source_columns c ON c.table_name = m.table_name AND c.column_name = field_name
GROUP BY ALL
