-- Code points of each distinct request's text.
WITH requests AS (
    SELECT DISTINCT ON (request_id) request_id, lyrics FROM classify_requests
)
SELECT request_id, CAST(length(lyrics) AS INTEGER) AS n_chars FROM requests
