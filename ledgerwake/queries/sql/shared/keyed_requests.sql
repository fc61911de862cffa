-- The write requests to the three tables; doc is null unless the row is a JSON object.
SELECT *,
    CASE WHEN json_valid(row_json) AND regexp_matches(row_json, '^\s*\{') THEN row_json END AS doc,
    try_cast(regexp_extract(doc ->> ('$.' || rtrim(table_name, 's') || '_id'), '^[+-]?\d+$') AS BIGINT) AS row_id
FROM write_requests
WHERE table_name IN ('customers', 'accounts', 'transactions')
