-- Events plus new alerts on the newest non-null exchange and policy rows.
WITH g AS (SELECT * FROM dm_macro_daily),
sx AS (
  SELECT ref_date, usd_brl_ptax AS v, LAG(usd_brl_ptax) OVER (ORDER BY ref_date) AS p
  FROM g WHERE usd_brl_ptax IS NOT NULL),
sm AS (
  SELECT ref_date, v, CAST(CAST(v AS DECIMAL(38,6)) * 1000000 AS HUGEINT) AS vi, CAST(CAST(p AS DECIMAL(38,6)) * 1000000 AS HUGEINT) AS pi
  FROM sx WHERE p IS NOT NULL AND p <> 0 AND ref_date = (SELECT MAX(ref_date) FROM g WHERE usd_brl_ptax IS NOT NULL)),
sq AS (SELECT ref_date, v, pi, (vi - pi) * 100000000 AS num FROM sm WHERE abs(vi - pi) * 40 >= abs(pi)),
sz AS (
  SELECT ref_date, v, sign(num) * sign(pi) AS dir,
         CAST(CAST(sign(num) * sign(pi) * ((2 * abs(num) + abs(pi)) // (2 * abs(pi))) AS DECIMAL(18,0))
              * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS zscore
  FROM sq),
cx AS (
  SELECT ref_date, selic_meta_aa AS v, LAG(selic_meta_aa) OVER (ORDER BY ref_date) AS p
  FROM g WHERE selic_meta_aa IS NOT NULL),
candidates AS (
  SELECT ref_date, CAST(1 AS BIGINT) AS series_id,
         CASE WHEN dir > 0 THEN 'SPIKE_UP' ELSE 'SPIKE_DOWN' END AS event_type,
         v AS event_value, zscore, '{"pct_change":' || CAST(zscore AS VARCHAR) || '}' AS details
  FROM sz
  UNION ALL
  SELECT ref_date, CAST(432 AS BIGINT), 'POLICY_CHANGE', v, CAST(NULL AS DECIMAL(18,6)),
         '{"previous":' || CAST(p AS VARCHAR) || ',"current":' || CAST(v AS VARCHAR) || '}'
  FROM cx WHERE p IS NOT NULL AND v <> p AND ref_date = (SELECT MAX(ref_date) FROM g WHERE selic_meta_aa IS NOT NULL)),
fresh AS (
  SELECT * FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM dm_events e WHERE e.ref_date = c.ref_date
                    AND e.series_id = c.series_id AND e.event_type = c.event_type)),
merged_events AS (
  SELECT * FROM dm_events
  UNION ALL
  SELECT (SELECT COALESCE(MAX(event_id), 0) FROM dm_events)
           + ROW_NUMBER() OVER (ORDER BY ref_date, series_id, event_type) AS event_id,
         ref_date, series_id, event_type, event_value, zscore, details, TIMESTAMPTZ '2026-07-01 10:30:00+00' AS created_at
  FROM fresh)
SELECT * FROM merged_events
