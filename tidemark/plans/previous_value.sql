-- The policy target rate with its preceding non-null value.
SELECT ref_date, selic_meta_aa, LAG(selic_meta_aa) OVER (ORDER BY ref_date) AS prev
FROM dm_macro_daily WHERE selic_meta_aa IS NOT NULL
