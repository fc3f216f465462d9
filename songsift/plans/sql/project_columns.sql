-- Each source's five required columns as strings, tagged with the source.
SELECT 'lyric_corpus_a' AS source, artist_name, track_name,
       CAST(release_date AS VARCHAR) AS release_date, genre, lyrics
FROM lyric_corpus_a
UNION ALL
SELECT 'lyric_corpus_b' AS source, artist_name, track_name, release_date, genre, lyrics
FROM lyric_corpus_b
