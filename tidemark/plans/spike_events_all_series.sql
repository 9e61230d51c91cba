-- The 2.5 percent spike rule per series of the typed table, in integer micro-units.
WITH x AS (
  SELECT series_id, ref_date, value_num AS v,
         LAG(value_num) OVER (PARTITION BY series_id ORDER BY ref_date) AS p
  FROM series_daily WHERE value_num IS NOT NULL),
m AS (
  SELECT series_id, ref_date, v, CAST(CAST(v AS DECIMAL(38,6)) * 1000000 AS HUGEINT) AS vi, CAST(CAST(p AS DECIMAL(38,6)) * 1000000 AS HUGEINT) AS pi
  FROM x WHERE p IS NOT NULL AND p <> 0),
q AS (
  SELECT series_id, ref_date, v, pi, (vi - pi) * 100000000 AS num FROM m
  WHERE abs(vi - pi) * 40 >= abs(pi))
SELECT series_id, ref_date,
       CASE WHEN sign(num) * sign(pi) > 0 THEN 'SPIKE_UP' ELSE 'SPIKE_DOWN' END AS event_type,
       v AS event_value,
       CAST(CAST(sign(num) * sign(pi) * ((2 * abs(num) + abs(pi)) // (2 * abs(pi))) AS DECIMAL(18,0))
            * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS zscore
FROM q
