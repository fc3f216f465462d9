-- Each distinct request, accepted unless its text is NULL or empty.
WITH requests AS (
    SELECT DISTINCT ON (request_id) request_id, lyrics FROM classify_requests
)
SELECT request_id, NOT (lyrics IS NULL OR lyrics = '') AS accepted,
       CASE WHEN lyrics IS NULL OR lyrics = '' THEN 'No lyrics provided' END AS reason
FROM requests
