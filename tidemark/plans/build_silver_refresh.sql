-- Typed table upserted with every parseable raw row of a known series.
WITH batch AS (
  SELECT r.series_id, c.series_name, r.ref_date, c.unit, r.source, regexp_replace(replace(regexp_replace(r.value_raw, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '.', ''), ',', '.') AS t
  FROM series_raw r JOIN series_catalog c ON c.series_id = r.series_id),
typed AS (SELECT *, CASE WHEN t = '' THEN CAST(0 AS DECIMAL(38,6)) WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t AS DECIMAL(38,6)) END AS wide FROM batch),
ok AS (
  SELECT series_id, series_name, ref_date, CAST(wide AS DECIMAL(18,6)) AS value_num, COALESCE(unit, '') AS unit,
         CASE WHEN source IS NULL OR source = '' THEN 'BCB/SGS' ELSE source END AS source
  FROM typed WHERE abs(wide) < 1000000000000)
SELECT * FROM series_daily d
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.series_id = d.series_id AND ok.ref_date = d.ref_date)
UNION ALL
SELECT *, TIMESTAMPTZ '2026-07-01 10:30:00+00' AS load_ts FROM ok
