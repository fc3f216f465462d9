-- Both sources projected to the five string columns and appended by name.
SELECT artist_name, track_name, CAST(release_date AS VARCHAR) AS release_date, genre, lyrics
FROM lyric_corpus_a
UNION ALL
SELECT artist_name, track_name, release_date, genre, lyrics
FROM lyric_corpus_b
