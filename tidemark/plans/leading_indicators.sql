-- Monthly changes of every series against each indicator's changes zero to twelve months later.
WITH monthly AS (
  SELECT series_id, date_trunc('month', ref_date) AS month, arg_max(value_num, ref_date) AS value
  FROM series_daily WHERE value_num IS NOT NULL GROUP BY ALL),
changes AS (
  SELECT m.series_id, m.month, m.value - b.value AS change
  FROM monthly m JOIN monthly b ON b.series_id = m.series_id AND b.month = m.month - INTERVAL 1 MONTH),
pairs AS (
  SELECT s.series_id, i.series_id AS indicator_id, CAST(datediff('month', s.month, i.month) AS INTEGER) AS lag_months,
         CAST(s.change AS DOUBLE) AS x, CAST(i.change AS DOUBLE) AS y
  FROM changes s JOIN changes i ON i.series_id IN (1, 11, 432, 433) AND i.series_id <> s.series_id
   AND i.month BETWEEN s.month AND s.month + INTERVAL 12 MONTH)
SELECT series_id, indicator_id, lag_months, count(*) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) END AS correlation
FROM pairs GROUP BY ALL HAVING count(*) >= 2
