-- Declared types of the required columns in both sources.
WITH cols AS (
    SELECT table_name, column_name,
           CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp'
                ELSE lower(data_type) END AS type_name
    FROM information_schema.columns
    WHERE column_name IN ('artist_name', 'track_name', 'release_date', 'genre', 'lyrics')
)
SELECT a.column_name, a.type_name AS type_a, b.type_name AS type_b,
       a.type_name = b.type_name AS agree, 'string' AS target
FROM cols a JOIN cols b ON a.column_name = b.column_name
WHERE a.table_name = 'lyric_corpus_a' AND b.table_name = 'lyric_corpus_b'
