-- Catalog plus default series whose id is absent.
WITH seeds(series_id, series_name, unit, frequency) AS (VALUES
  (CAST(1 AS BIGINT), 'FX_SELL', 'R$/US$', 'daily'), (11, 'DAILY_RATE', '% a.d.', 'daily'),
  (432, 'POLICY_TARGET', '% a.a.', 'daily'), (433, 'PRICES_MM', '% a.m.', 'monthly'),
  (20, 'NEW_SERIES', NULL, 'daily'))
SELECT * FROM series_catalog
UNION ALL
SELECT series_id, series_name, unit, frequency, 'BCB/SGS', 'https://api.example.invalid/dados/serie/sgs.' || series_id || '/dados',
       true, TIMESTAMPTZ '2026-07-01 10:30:00+00', TIMESTAMPTZ '2026-07-01 10:30:00+00'
FROM seeds WHERE series_id NOT IN (SELECT series_id FROM series_catalog WHERE series_id IS NOT NULL)
