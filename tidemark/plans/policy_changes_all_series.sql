-- Level changes per series of the typed table.
WITH x AS (
  SELECT series_id, ref_date, value_num,
         LAG(value_num) OVER (PARTITION BY series_id ORDER BY ref_date) AS previous
  FROM series_daily WHERE value_num IS NOT NULL)
SELECT series_id, ref_date, 'POLICY_CHANGE' AS event_type, value_num AS event_value, previous
FROM x WHERE previous IS NOT NULL AND value_num <> previous
