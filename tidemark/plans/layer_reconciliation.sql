-- Per series: raw rows, typed rows, raw keys not typed, typed keys without raw rows.
WITH r AS (SELECT DISTINCT series_id, ref_date FROM series_raw),
d AS (SELECT DISTINCT series_id, ref_date FROM series_daily),
ids AS (SELECT series_id FROM r UNION SELECT series_id FROM d)
SELECT ids.series_id,
  (SELECT COUNT(*) FROM series_raw x WHERE x.series_id = ids.series_id) AS n_raw,
  (SELECT COUNT(*) FROM series_daily x WHERE x.series_id = ids.series_id) AS n_daily,
  (SELECT COUNT(*) FROM r WHERE r.series_id = ids.series_id
     AND NOT EXISTS (SELECT 1 FROM d WHERE d.series_id = r.series_id AND d.ref_date = r.ref_date)) AS n_pending,
  (SELECT COUNT(*) FROM d WHERE d.series_id = ids.series_id
     AND NOT EXISTS (SELECT 1 FROM r WHERE r.series_id = d.series_id AND r.ref_date = d.ref_date)) AS n_daily_only
FROM ids
