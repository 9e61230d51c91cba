-- Raw rows of known series with catalog name and unit.
SELECT r.*, c.series_name, c.unit
FROM series_raw r JOIN series_catalog c ON c.series_id = r.series_id
