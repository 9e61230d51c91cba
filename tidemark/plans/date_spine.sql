-- Distinct observation dates of all series.
SELECT DISTINCT ref_date FROM series_daily WHERE ref_date IS NOT NULL
