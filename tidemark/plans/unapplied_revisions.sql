-- Typed keys whose raw text parses to a different value than the typed one.
WITH n AS (
  SELECT series_id, ref_date, value_raw,
         regexp_replace(replace(regexp_replace(value_raw, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                                '.', ''), ',', '.') AS t
  FROM series_raw),
w AS (
  SELECT *, CASE WHEN t = '' THEN CAST(0 AS DECIMAL(38,6))
                 WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 THEN try_cast(t AS DECIMAL(38,6)) END AS wide
  FROM n),
r AS (SELECT series_id, ref_date, value_raw, CAST(wide AS DECIMAL(18,6)) AS raw_value
      FROM w WHERE abs(wide) < 1000000000000)
SELECT r.series_id, r.ref_date, r.value_raw, r.raw_value, d.value_num AS daily_value
FROM r JOIN series_daily d ON d.series_id = r.series_id AND d.ref_date = r.ref_date
WHERE r.raw_value IS DISTINCT FROM d.value_num
