-- Typed values of series sent as JSON numbers, read from the raw text with a decimal dot.
WITH kinds AS (
  SELECT series_id, CASE WHEN json_valid(payload_json) THEN json_type(payload_json, '$.valor') END AS kind FROM series_raw),
number_series AS (
  SELECT series_id FROM kinds GROUP BY series_id
  HAVING count(*) FILTER (kind IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')) > count(*) FILTER (kind = 'VARCHAR')),
texts AS (
  SELECT series_id, ref_date, replace(regexp_replace(value_raw, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), ',', '') AS t
  FROM series_raw WHERE series_id IN (SELECT series_id FROM number_series)),
numbers AS (
  SELECT series_id, ref_date, CASE WHEN t = '' THEN 0
         WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(t AS DECIMAL(38,6)) END AS n
  FROM texts)
SELECT d.series_id, d.series_name, d.ref_date, COALESCE(CAST(n AS DECIMAL(18,6)), d.value_num) AS value_num, d.unit, d.source,
       CASE WHEN n IS NOT NULL AND n IS DISTINCT FROM d.value_num THEN TIMESTAMPTZ '2026-07-01 10:30:00+00' ELSE d.load_ts END AS load_ts
FROM series_daily d LEFT JOIN numbers r ON r.series_id = d.series_id AND r.ref_date = d.ref_date AND abs(n) < 1000000000000
