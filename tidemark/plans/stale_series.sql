-- Newest typed date of every active series and its days behind 2026-07-01.
SELECT c.series_id, c.frequency, l.last_date, CAST(DATE '2026-07-01' - l.last_date AS INTEGER) AS days_behind
FROM series_catalog c
LEFT JOIN (SELECT series_id, MAX(ref_date) AS last_date FROM series_daily GROUP BY series_id) l
  ON l.series_id = c.series_id
WHERE c.active
