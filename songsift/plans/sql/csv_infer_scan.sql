-- The merged corpus, as read back from CSV with inferred (string) types.
WITH projected AS (
    SELECT 'lyric_corpus_a' AS source, artist_name, track_name,
           CAST(release_date AS VARCHAR) AS release_date, genre, lyrics
    FROM lyric_corpus_a
    UNION ALL
    SELECT 'lyric_corpus_b' AS source, artist_name, track_name, release_date, genre, lyrics
    FROM lyric_corpus_b
),
merged AS (
    -- values exactly equal to a null marker become NULL
    SELECT source,
           CASE WHEN artist_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE artist_name END AS artist_name,
           CASE WHEN track_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE track_name END AS track_name,
           CASE WHEN release_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE release_date END AS release_date,
           CASE WHEN genre IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE genre END AS genre,
           CASE WHEN lyrics IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE lyrics END AS lyrics
    FROM projected
)
SELECT artist_name, track_name, release_date, genre, lyrics FROM merged
