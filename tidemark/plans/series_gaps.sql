-- Holes of more than seven days between consecutive rows of daily series.
WITH d AS (
  SELECT s.series_id, s.ref_date,
         LAG(s.ref_date) OVER (PARTITION BY s.series_id ORDER BY s.ref_date) AS prev_date
  FROM series_daily s
  WHERE s.series_id IN (SELECT series_id FROM series_catalog WHERE lower(trim(frequency)) IN ('daily', '')))
SELECT series_id, prev_date AS gap_start, ref_date AS gap_end, CAST(ref_date - prev_date AS INTEGER) AS gap_days
FROM d WHERE ref_date - prev_date > 7
