-- Twelve-row running sum of series 433.
SELECT ref_date, value_num,
       CAST(SUM(value_num) OVER (ORDER BY ref_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
            AS DECIMAL(18,6)) AS sum_12
FROM series_daily WHERE series_id = 433
