-- Null-marker values and NULLs per string column of each source.
SELECT 'lyric_corpus_a' AS table_name, 'artist_name' AS column_name, count(*) FILTER (WHERE artist_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS markers, count(*) FILTER (WHERE artist_name IS NULL) AS nulls FROM lyric_corpus_a
UNION ALL
SELECT 'lyric_corpus_a' AS table_name, 'track_name' AS column_name, count(*) FILTER (WHERE track_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS markers, count(*) FILTER (WHERE track_name IS NULL) AS nulls FROM lyric_corpus_a
UNION ALL
SELECT 'lyric_corpus_a' AS table_name, 'genre' AS column_name, count(*) FILTER (WHERE genre IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS markers, count(*) FILTER (WHERE genre IS NULL) AS nulls FROM lyric_corpus_a
UNION ALL
SELECT 'lyric_corpus_a' AS table_name, 'lyrics' AS column_name, count(*) FILTER (WHERE lyrics IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS markers, count(*) FILTER (WHERE lyrics IS NULL) AS nulls FROM lyric_corpus_a
UNION ALL
SELECT 'lyric_corpus_a' AS table_name, 'topic' AS column_name, count(*) FILTER (WHERE topic IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS markers, count(*) FILTER (WHERE topic IS NULL) AS nulls FROM lyric_corpus_a
UNION ALL
SELECT 'lyric_corpus_b' AS table_name, 'lyrics' AS column_name, count(*) FILTER (WHERE lyrics IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS markers, count(*) FILTER (WHERE lyrics IS NULL) AS nulls FROM lyric_corpus_b
UNION ALL
SELECT 'lyric_corpus_b' AS table_name, 'genre' AS column_name, count(*) FILTER (WHERE genre IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS markers, count(*) FILTER (WHERE genre IS NULL) AS nulls FROM lyric_corpus_b
UNION ALL
SELECT 'lyric_corpus_b' AS table_name, 'track_name' AS column_name, count(*) FILTER (WHERE track_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS markers, count(*) FILTER (WHERE track_name IS NULL) AS nulls FROM lyric_corpus_b
UNION ALL
SELECT 'lyric_corpus_b' AS table_name, 'artist_name' AS column_name, count(*) FILTER (WHERE artist_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS markers, count(*) FILTER (WHERE artist_name IS NULL) AS nulls FROM lyric_corpus_b
UNION ALL
SELECT 'lyric_corpus_b' AS table_name, 'release_date' AS column_name, count(*) FILTER (WHERE release_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS markers, count(*) FILTER (WHERE release_date IS NULL) AS nulls FROM lyric_corpus_b
UNION ALL
SELECT 'lyric_corpus_b' AS table_name, 'submitted_by' AS column_name, count(*) FILTER (WHERE submitted_by IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) AS markers, count(*) FILTER (WHERE submitted_by IS NULL) AS nulls FROM lyric_corpus_b
