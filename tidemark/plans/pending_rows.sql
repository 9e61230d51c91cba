-- Raw rows of known series whose key is absent from the typed table.
SELECT r.series_id, r.ref_date, r.value_raw, c.series_name, c.unit, r.source
FROM series_raw r JOIN series_catalog c ON c.series_id = r.series_id
WHERE NOT EXISTS (SELECT 1 FROM series_daily d WHERE d.series_id = r.series_id AND d.ref_date = r.ref_date)
