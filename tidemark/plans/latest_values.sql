-- Each measure's value on its own newest non-null date.
SELECT
  (SELECT selic_meta_aa FROM dm_macro_daily WHERE selic_meta_aa IS NOT NULL ORDER BY ref_date DESC LIMIT 1) AS selic_meta_aa,
  (SELECT selic_diaria_ad FROM dm_macro_daily WHERE selic_diaria_ad IS NOT NULL ORDER BY ref_date DESC LIMIT 1) AS selic_diaria_ad,
  (SELECT usd_brl_ptax FROM dm_macro_daily WHERE usd_brl_ptax IS NOT NULL ORDER BY ref_date DESC LIMIT 1) AS usd_brl_ptax,
  (SELECT ipca_mm FROM dm_macro_daily WHERE ipca_mm IS NOT NULL ORDER BY ref_date DESC LIMIT 1) AS ipca_mm,
  (SELECT ipca_12m FROM dm_macro_daily WHERE ipca_12m IS NOT NULL ORDER BY ref_date DESC LIMIT 1) AS ipca_12m
