-- Request numbers saved more than once.
SELECT request_seq, MIN(series_id) AS series_id, COUNT(*) AS copies
FROM api_responses GROUP BY request_seq HAVING COUNT(*) > 1
