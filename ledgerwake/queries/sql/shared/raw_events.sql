-- The rows of the three raw tables, typed.
SELECT * FROM typed_events WHERE stage <= 3
