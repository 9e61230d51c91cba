-- Twelve-row running sum of every series.
SELECT series_id, ref_date, value_num,
       CAST(SUM(value_num) OVER (PARTITION BY series_id ORDER BY ref_date
                                 ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS DECIMAL(18,6)) AS sum_12
FROM series_daily
