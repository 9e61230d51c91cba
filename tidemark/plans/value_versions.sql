-- Spans in which each value was the known one: runs with equal numbers in a row are one span.
WITH answers AS (SELECT DISTINCT request_seq, series_id, run_ts, body FROM api_responses),
elements AS (
  SELECT request_seq, series_id, run_ts, unnest(json_extract(body, '$[*]')) AS el,
         generate_subscripts(json_extract(body, '$[*]'), 1) AS pos
  FROM answers WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'),
texts AS (
  SELECT *, json_extract_string(el, '$.data') AS day,
         CASE WHEN json_type(el, '$.valor') = 'VARCHAR' THEN json_extract_string(el, '$.valor')
              ELSE CAST(json_extract(el, '$.valor') AS VARCHAR) END AS valor
  FROM elements WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.data') = 'VARCHAR' AND json_exists(el, '$.valor')),
cleaned AS (
  SELECT request_seq, series_id, run_ts, pos, CAST(try_strptime(day, '%d/%m/%Y') AS DATE) AS ref_date,
         regexp_replace(replace(regexp_replace(valor, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '.', ''), ',', '.') AS t
  FROM texts WHERE regexp_full_match(day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')),
numbers AS (
  SELECT *, CASE WHEN t = '' THEN 0
                 WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 THEN try_cast(t AS DECIMAL(38,6)) END AS number
  FROM cleaned WHERE ref_date IS NOT NULL),
per_run AS (
  SELECT series_id, ref_date, run_ts, arg_max(number, (request_seq, pos)) AS number
  FROM numbers WHERE abs(number) < 1000000000000 GROUP BY ALL),
changes AS (
  SELECT * FROM per_run
  QUALIFY lag(number) OVER (PARTITION BY series_id, ref_date ORDER BY run_ts) IS DISTINCT FROM number)
SELECT series_id, ref_date, run_ts AS valid_from,
       (SELECT min(later.run_ts) FROM changes later
        WHERE later.series_id = c.series_id AND later.ref_date = c.ref_date AND later.run_ts > c.run_ts) AS valid_to,
       CAST(number AS DECIMAL(18,6)) AS value_num
FROM changes c
