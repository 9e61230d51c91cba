-- The wide table in date order.
SELECT * FROM dm_macro_daily ORDER BY ref_date
