-- Active catalog rows with their fetch fields.
SELECT series_id, series_name, source_url, frequency FROM series_catalog WHERE active
