-- The twenty newest dates of the wide table.
SELECT * FROM dm_macro_daily ORDER BY ref_date DESC LIMIT 20
