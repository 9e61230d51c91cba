-- Exchange-rate spikes of at least 2.5 percent over the wide table. The test and the
-- rounding use integer micro-units: |v - p| * 100 >= 2.5 * |p| is |V - P| * 40 >= |P|,
-- and the percent change at six places is (V - P) * 10^8 / P rounded half away from zero.
WITH x AS (
  SELECT ref_date, usd_brl_ptax AS v, LAG(usd_brl_ptax) OVER (ORDER BY ref_date) AS p
  FROM dm_macro_daily WHERE usd_brl_ptax IS NOT NULL),
m AS (
  SELECT ref_date, v, CAST(CAST(v AS DECIMAL(38,6)) * 1000000 AS HUGEINT) AS vi, CAST(CAST(p AS DECIMAL(38,6)) * 1000000 AS HUGEINT) AS pi
  FROM x WHERE p IS NOT NULL AND p <> 0),
q AS (
  SELECT ref_date, v, pi, (vi - pi) * 100000000 AS num FROM m WHERE abs(vi - pi) * 40 >= abs(pi)),
z AS (
  SELECT ref_date, v, sign(num) * sign(pi) AS dir,
         CAST(CAST(sign(num) * sign(pi) * ((2 * abs(num) + abs(pi)) // (2 * abs(pi))) AS DECIMAL(18,0))
              * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS zscore
  FROM q)
SELECT ref_date, CAST(1 AS BIGINT) AS series_id,
       CASE WHEN dir > 0 THEN 'SPIKE_UP' ELSE 'SPIKE_DOWN' END AS event_type,
       v AS event_value, zscore,
       '{"pct_change":' || CAST(zscore AS VARCHAR) || '}' AS details
FROM z
