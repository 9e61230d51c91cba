-- Newest non-null row per series with the preceding non-null value.
WITH x AS (
  SELECT series_id, ref_date, value_num,
         LAG(value_num) OVER (PARTITION BY series_id ORDER BY ref_date) AS prev_value,
         ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY ref_date DESC) AS rn
  FROM series_daily WHERE value_num IS NOT NULL)
SELECT series_id, ref_date, value_num, prev_value FROM x WHERE rn = 1
