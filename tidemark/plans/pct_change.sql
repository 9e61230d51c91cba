-- Day-over-day percent change of the exchange rate over its non-null rows.
WITH x AS (
  SELECT ref_date, usd_brl_ptax, LAG(usd_brl_ptax) OVER (ORDER BY ref_date) AS prev
  FROM dm_macro_daily WHERE usd_brl_ptax IS NOT NULL)
SELECT ref_date, usd_brl_ptax, prev,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE CAST(usd_brl_ptax - prev AS DOUBLE) * 100 / CAST(prev AS DOUBLE) END AS pct_change
FROM x
