-- Each distinct request with its error message or a result flag.
WITH requests AS (
    SELECT DISTINCT ON (request_id) request_id, lyrics FROM classify_requests
)
SELECT request_id, CASE WHEN lyrics IS NULL OR lyrics = '' THEN 'No lyrics provided' END AS error,
       NOT (lyrics IS NULL OR lyrics = '') AS has_result
FROM requests
