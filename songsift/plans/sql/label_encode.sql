-- Every distinct genre with its training label index, k for unseen genres and NULL.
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
),
split AS (
    SELECT *, ('0x' || substr(md5('42:' || lyrics), 1, 8))::BIGINT % 10000 < 8000 AS is_train
    FROM merged
    WHERE lyrics IS NOT NULL AND lyrics <> '' AND genre IS NOT NULL
),
counts AS (SELECT genre, count(*) AS n FROM split WHERE is_train GROUP BY genre),
idx AS (SELECT genre, row_number() OVER (ORDER BY n DESC, genre) - 1 AS label_index FROM counts),
k AS (SELECT count(*) AS k FROM idx),
values_ AS (SELECT DISTINCT genre FROM merged)
SELECT v.genre, CAST(coalesce(i.label_index, (SELECT k FROM k)) AS DOUBLE) AS label
FROM values_ v LEFT JOIN idx i ON i.genre = v.genre
