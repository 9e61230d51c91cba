-- Bodies and elements of saved answers that yield no raw row, with one reason.
WITH answers AS (SELECT DISTINCT request_seq, series_id, body FROM api_responses),
arrays AS (
  SELECT request_seq, series_id, json_extract(body, '$[*]') AS els FROM answers
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'),
elements AS (
  SELECT request_seq, series_id, unnest(els) AS el, generate_subscripts(els, 1) - 1 AS pos FROM arrays),
judged AS (
  SELECT request_seq, series_id, CAST(pos AS INTEGER) AS pos, CAST(el AS VARCHAR) AS raw,
         CASE WHEN json_type(el) <> 'OBJECT' THEN 'not_object'
              WHEN json_type(el, '$.data') IS DISTINCT FROM 'VARCHAR' OR json_extract_string(el, '$.data') = '' THEN 'missing_data'
              WHEN NOT json_exists(el, '$.valor') THEN 'missing_valor'
              WHEN NOT regexp_full_match(json_extract_string(el, '$.data'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   OR try_strptime(json_extract_string(el, '$.data'), '%d/%m/%Y') IS NULL THEN 'bad_date' END AS reason
  FROM elements)
SELECT request_seq, CAST(NULL AS INTEGER) AS pos, series_id,
       CASE WHEN body IS NULL THEN 'no_body' WHEN NOT json_valid(body) THEN 'bad_json' ELSE 'not_array' END AS reason,
       CAST(NULL AS VARCHAR) AS raw
FROM answers WHERE body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'ARRAY'
UNION ALL
SELECT request_seq, pos, series_id, reason, raw FROM judged WHERE reason IS NOT NULL
