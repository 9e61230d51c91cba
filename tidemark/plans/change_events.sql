-- Policy-rate changes: dates whose target rate differs from the previous non-null one.
WITH x AS (
  SELECT ref_date, selic_meta_aa AS v, LAG(selic_meta_aa) OVER (ORDER BY ref_date) AS p
  FROM dm_macro_daily WHERE selic_meta_aa IS NOT NULL)
SELECT ref_date, CAST(432 AS BIGINT) AS series_id, 'POLICY_CHANGE' AS event_type,
       v AS event_value, CAST(NULL AS DECIMAL(18,6)) AS zscore,
       '{"previous":' || CAST(p AS VARCHAR) || ',"current":' || CAST(v AS VARCHAR) || '}' AS details
FROM x WHERE p IS NOT NULL AND v <> p
