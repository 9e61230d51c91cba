-- One request per fetchable series for the 365 days ending 2026-07-01.
SELECT series_id, series_name, source_url,
       CASE WHEN COALESCE(frequency, 'daily') = '' THEN 'daily' ELSE COALESCE(frequency, 'daily') END AS frequency,
       DATE '2026-07-01' - 365 AS window_start, DATE '2026-07-01' AS window_end,
       source_url || '?formato=json&dataInicial=' || strftime(DATE '2026-07-01' - 365, '%d/%m/%Y')
                  || '&dataFinal=' || strftime(DATE '2026-07-01', '%d/%m/%Y') AS url
FROM series_catalog
WHERE active AND series_id IS NOT NULL AND series_id <> 0 AND source_url IS NOT NULL AND source_url <> ''
