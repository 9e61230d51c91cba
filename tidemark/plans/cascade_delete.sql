-- Raw table without the rows of inactive catalog series.
WITH doomed AS (SELECT series_id FROM series_catalog WHERE NOT active)
SELECT * FROM series_raw WHERE series_id NOT IN (SELECT series_id FROM doomed)
