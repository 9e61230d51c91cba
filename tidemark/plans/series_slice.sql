-- The exchange-rate series as a date and a wide-table column.
SELECT ref_date, value_num AS usd_brl_ptax FROM series_daily WHERE series_id = 1
