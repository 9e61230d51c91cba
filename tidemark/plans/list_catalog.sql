-- The whole catalog.
SELECT * FROM series_catalog ORDER BY series_id
