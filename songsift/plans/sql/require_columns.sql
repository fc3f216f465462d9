-- Each source and required name, and whether the source has that column.
WITH required(column_name) AS (
    VALUES ('artist_name'), ('track_name'), ('release_date'), ('genre'), ('lyrics')
),
sources(source) AS (VALUES ('lyric_corpus_a'), ('lyric_corpus_b'))
SELECT s.source, r.column_name,
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = s.source AND c.column_name = r.column_name) AS present
FROM sources s, required r
