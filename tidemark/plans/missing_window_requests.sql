-- Requests for days without a usable answer, found day by day.
WITH series AS (
  SELECT series_id, series_name, source_url, COALESCE(NULLIF(frequency, ''), 'daily') AS frequency FROM series_catalog
  WHERE active AND series_id <> 0 AND source_url <> ''),
days AS (SELECT CAST(unnest(generate_series(DATE '2015-01-01', DATE '2026-07-01', INTERVAL 1 DAY)) AS DATE) AS day),
covered AS (
  SELECT DISTINCT series_id, window_start, window_end FROM api_responses
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'),
open_days AS (
  SELECT series_id, day, day - CAST(row_number() OVER (PARTITION BY series_id ORDER BY day) AS INTEGER) AS run
  FROM series s, days d
  WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.series_id = s.series_id AND d.day BETWEEN c.window_start AND c.window_end)),
runs AS (SELECT series_id, min(day) AS window_start, max(day) AS window_end FROM open_days GROUP BY series_id, run)
SELECT series_id, series_name, source_url, frequency, window_start, window_end,
       source_url || '?formato=json&dataInicial=' || strftime(window_start, '%d/%m/%Y')
                  || '&dataFinal=' || strftime(window_end, '%d/%m/%Y') AS url
FROM runs JOIN series USING (series_id)
