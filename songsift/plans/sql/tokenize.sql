-- ASCII word tokens of each lower-cased lyric, with zero-based positions.
WITH t AS (
    SELECT entry_id, regexp_extract_all(lower(lyrics), '\w+') AS tokens
    FROM lyric_corpus_a WHERE lyrics IS NOT NULL
)
SELECT entry_id, CAST(unnest(range(len(tokens))) AS INTEGER) AS position, unnest(tokens) AS token
FROM t WHERE len(tokens) > 0
