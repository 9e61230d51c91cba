-- Fetch outcomes per series, repeated landings counted once.
WITH answers AS (SELECT DISTINCT request_seq, series_id, run_ts, http_status, body FROM api_responses),
classed AS (
  SELECT *, CASE WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'ARRAY' THEN 'bad'
                 WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'array' END AS cls
  FROM answers)
SELECT series_id, COUNT(*) AS n_responses,
       COUNT(*) FILTER (WHERE http_status = 200 AND cls = 'array') AS n_ok,
       COUNT(*) FILTER (WHERE cls = 'empty' AND NOT (http_status = 200 AND cls = 'array')) AS n_empty,
       COUNT(*) FILTER (WHERE NOT (COALESCE(http_status = 200, false) AND cls = 'array') AND cls <> 'empty') AS n_failed,
       MAX(run_ts) FILTER (WHERE http_status = 200 AND cls = 'array') AS last_ok_run_ts
FROM classed GROUP BY series_id
