-- Each key's newest usable delivery, unless that is a delete.
SELECT * FROM usable_events
QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY place DESC) = 1 AND op <> 'd'
