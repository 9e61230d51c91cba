-- Rows breaking each integrity rule, one count per rule.
WITH cat AS (SELECT series_id FROM series_catalog)
SELECT 'catalog_duplicate_id' AS rule, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT series_id FROM series_catalog)) AS n FROM series_catalog
UNION ALL SELECT 'catalog_null_required', COUNT(*) FILTER (WHERE series_name IS NULL OR frequency IS NULL OR source IS NULL OR source_url IS NULL OR active IS NULL OR created_at IS NULL OR updated_at IS NULL) FROM series_catalog
UNION ALL SELECT 'raw_duplicate_key', COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT series_id, ref_date FROM series_raw)) FROM series_raw
UNION ALL SELECT 'raw_null_required', COUNT(*) FILTER (WHERE value_raw IS NULL OR source IS NULL OR ingested_at IS NULL) FROM series_raw
UNION ALL SELECT 'raw_orphan_series', COUNT(*) FILTER (WHERE series_id IS NULL OR series_id NOT IN (SELECT series_id FROM cat WHERE series_id IS NOT NULL)) FROM series_raw
UNION ALL SELECT 'daily_duplicate_key', COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT series_id, ref_date FROM series_daily)) FROM series_daily
UNION ALL SELECT 'daily_null_required', COUNT(*) FILTER (WHERE series_name IS NULL OR source IS NULL OR load_ts IS NULL) FROM series_daily
UNION ALL SELECT 'daily_null_value', COUNT(*) FILTER (WHERE value_num IS NULL) FROM series_daily
UNION ALL SELECT 'daily_orphan_series', COUNT(*) FILTER (WHERE series_id IS NULL OR series_id NOT IN (SELECT series_id FROM cat WHERE series_id IS NOT NULL)) FROM series_daily
UNION ALL SELECT 'gold_duplicate_date', COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT ref_date FROM dm_macro_daily)) FROM dm_macro_daily
UNION ALL SELECT 'events_duplicate_key', COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT ref_date, series_id, event_type FROM dm_events)) FROM dm_events
UNION ALL SELECT 'events_bad_type', COUNT(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('SPIKE_UP', 'SPIKE_DOWN', 'POLICY_CHANGE', 'CROSS_MM')) FROM dm_events
