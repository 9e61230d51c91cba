-- Events per series, exact type and year of reference date.
SELECT series_id, event_type, CAST(year(ref_date) AS INTEGER) AS year, COUNT(*) AS n
FROM dm_events GROUP BY series_id, event_type, year(ref_date)
