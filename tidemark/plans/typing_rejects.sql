-- Raw rows of known series whose value text fails Brazilian-format parsing, with the reason.
WITH n AS (
  SELECT r.series_id, r.ref_date, r.value_raw,
         regexp_replace(replace(regexp_replace(r.value_raw, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                                '.', ''), ',', '.') AS t
  FROM series_raw r JOIN series_catalog c ON c.series_id = r.series_id),
w AS (
  SELECT *, regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AS shaped,
         CASE WHEN t = '' THEN CAST(0 AS DECIMAL(38,6))
              WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(t AS DECIMAL(38,6)) END AS wide
  FROM n)
SELECT series_id, ref_date, value_raw,
       CASE WHEN value_raw IS NULL THEN 'missing_value'
            WHEN t <> '' AND NOT shaped THEN 'not_a_number'
            ELSE 'out_of_range' END AS reject_reason
FROM w WHERE wide IS NULL OR abs(wide) >= 1000000000000
