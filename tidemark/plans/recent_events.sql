-- The twenty most recently recorded events, ties broken by date, series and type.
SELECT ref_date, series_id, event_type, event_value, zscore, details, created_at
FROM dm_events
ORDER BY created_at DESC, ref_date DESC, series_id ASC, event_type ASC
LIMIT 20
