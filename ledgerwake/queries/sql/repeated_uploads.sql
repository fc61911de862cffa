WITH contents AS (
    SELECT file_path, max(landed_at) AS landed_at, count(*) AS lines,
        list(line_no || '|' || line_text ORDER BY line_no) AS content
    FROM landing_lines GROUP BY file_path
)
SELECT file_path, landed_at, lines, first(file_path) OVER same AS original_path,
    first(landed_at) OVER same AS original_landed_at
FROM contents
WINDOW same AS (PARTITION BY content ORDER BY landed_at, file_path)
QUALIFY file_path <> original_path
