-- First date, last date and row count per series of the raw table.
SELECT series_id, MIN(ref_date) AS min_date, MAX(ref_date) AS max_date, COUNT(*) AS n
FROM series_raw GROUP BY series_id
