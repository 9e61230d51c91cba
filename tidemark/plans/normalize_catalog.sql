-- Fetchable series: active, non-zero id, non-empty URL, frequency defaulted.
SELECT series_id, series_name, source_url, COALESCE(frequency, 'daily') AS frequency
FROM series_catalog
WHERE active AND series_id IS NOT NULL AND series_id <> 0 AND source_url IS NOT NULL AND source_url <> ''
