-- One row per readable insert or update and column of its table.
SELECT *,
    json_exists(doc, '$.' || column_name) AS given,
    json_type(doc, '$.' || column_name) AS json_kind,
    doc ->> ('$.' || column_name) AS text,
    regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
    CASE WHEN is_number THEN try_cast(round(try_cast(text AS DECIMAL(38, 20)), 2) AS DECIMAL(14, 2)) END AS money,
    make_timestamp(try_cast(regexp_extract(text, '^[+-]?\d{1,17}$') AS BIGINT)) AS moment
FROM keyed_requests JOIN source_columns USING (table_name)
WHERE verb IN ('insert', 'update') AND doc IS NOT NULL
