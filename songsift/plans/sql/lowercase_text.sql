-- Lower-cased lyrics of the research corpus.
SELECT entry_id, lower(lyrics) AS lyrics FROM lyric_corpus_a
