-- Element dates read as day/month/year, rejects flagged.
WITH answers AS (SELECT DISTINCT request_seq, series_id, body FROM api_responses),
arrays AS (
  SELECT request_seq, series_id, json_extract(body, '$[*]') AS els FROM answers
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'),
elements AS (
  SELECT request_seq, series_id, unnest(els) AS el, generate_subscripts(els, 1) - 1 AS pos FROM arrays),
usable AS (
  SELECT request_seq, series_id, CAST(pos AS INTEGER) AS pos, el,
         json_extract_string(el, '$.data') AS data,
         CASE json_type(el, '$.valor')
              WHEN 'VARCHAR' THEN json_extract_string(el, '$.valor')
              WHEN 'NULL' THEN 'null'
              ELSE CAST(json_extract(el, '$.valor') AS VARCHAR) END AS valor
  FROM elements
  WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.data') = 'VARCHAR'
    AND json_extract_string(el, '$.data') <> '' AND json_exists(el, '$.valor')),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS ref_date
  FROM usable),
bronze_rows AS (
  SELECT series_id, request_seq, pos, ref_date, valor AS value_raw,
         '{"data":' || CAST(json_extract(el, '$.data') AS VARCHAR) || ',"valor":'
           || CAST(json_extract(el, '$.valor') AS VARCHAR) || '}' AS payload_json,
         'BCB/SGS' AS source
  FROM dated WHERE ref_date IS NOT NULL)
SELECT request_seq, pos, data, ref_date,
       CASE WHEN data IS NULL OR data = '' THEN 'missing_date'
            WHEN NOT regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 'bad_date_format'
            WHEN ref_date IS NULL THEN 'impossible_date' END AS reject_reason
FROM dated
