-- Series ids used by other tables but unknown to the catalog, with their row counts.
SELECT source_table, series_id, COUNT(*) AS n FROM (
  SELECT 'api_responses' AS source_table, series_id FROM api_responses
  UNION ALL SELECT 'series_raw', series_id FROM series_raw
  UNION ALL SELECT 'series_daily', series_id FROM series_daily
  UNION ALL SELECT 'dm_events', series_id FROM dm_events) t
WHERE series_id NOT IN (SELECT series_id FROM series_catalog WHERE series_id IS NOT NULL)
GROUP BY source_table, series_id
