-- Raw table merged with parsed answers of fetchable series.
WITH fetchable AS (
  SELECT series_id FROM series_catalog
  WHERE active AND series_id IS NOT NULL AND series_id <> 0 AND source_url IS NOT NULL AND source_url <> ''),
answers AS (SELECT DISTINCT request_seq, series_id, body FROM api_responses WHERE series_id IN (SELECT series_id FROM fetchable)),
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
  FROM dated WHERE ref_date IS NOT NULL),
winners AS (
  SELECT series_id, ref_date, value_raw, payload_json FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id, ref_date ORDER BY request_seq DESC, pos DESC) AS rn
    FROM bronze_rows) WHERE rn = 1),
merged_raw AS (
  SELECT series_id, ref_date, value_raw, payload_json, source, ingested_at FROM series_raw o
  WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.series_id = o.series_id AND w.ref_date = o.ref_date)
  UNION ALL
  SELECT w.series_id, w.ref_date, w.value_raw, w.payload_json, COALESCE(o.source, 'BCB/SGS') AS source,
         TIMESTAMPTZ '2026-07-01 10:30:00+00' AS ingested_at
  FROM winners w LEFT JOIN series_raw o ON o.series_id = w.series_id AND o.ref_date = w.ref_date)
SELECT * FROM merged_raw
