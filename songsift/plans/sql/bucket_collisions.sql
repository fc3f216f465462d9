-- Distinct training terms per bucket with the bucket's document frequency.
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
stop_words AS (
    -- the 181 English stop words of the classifier's stop-word stage
    SELECT ['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would'] AS words
),
train_docs AS (
    SELECT row_number() OVER () AS doc, list_filter(regexp_extract_all(lower(lyrics), '\w+'), lambda x: NOT list_contains(sw.words, x)) AS kept FROM split, stop_words sw WHERE is_train
),
train_tokens AS (SELECT doc, unnest(kept) AS term FROM train_docs),
vocab AS (SELECT DISTINCT term FROM train_tokens),
k AS (  -- little-endian 4-byte blocks of each term, the last one zero-padded
    SELECT term, length(term) AS n,
           list_transform(range(0, length(term), 4), lambda i:
             list_sum(list_transform(range(least(4, length(term) - i)), lambda j:
               ascii(term[i + j + 1])::HUGEINT << (8 * j)))) AS ks
    FROM vocab
),
m AS (
    SELECT term, n, list_transform(list_transform(ks, lambda x: x * 3432918353 % 4294967296), lambda x:
             (((x << 15) | (x >> 17)) % 4294967296) * 461845907 % 4294967296) AS ks
    FROM k
),
b AS (
    SELECT term, xor(xor(list_reduce(list_prepend(42::HUGEINT, ks[1:n // 4]), lambda h, x:
             ((((xor(h, x) << 13) | (xor(h, x) >> 19)) % 4294967296) * 5 + 3864292196) % 4294967296),
             coalesce(ks[n // 4 + 1], 0)), n::HUGEINT) AS h
    FROM m
),
f1 AS (SELECT term, xor(h, h >> 16) * 2246822507 % 4294967296 AS h FROM b),
f2 AS (SELECT term, xor(h, h >> 13) * 3266489909 % 4294967296 AS h FROM f1),
f3 AS (SELECT term, xor(h, h >> 16) AS h FROM f2),
buckets AS (  -- MurmurHash3 x86-32 (seed 42) read as signed, taken non-negative mod 10000
    SELECT term, (((h - (h >> 31) * 4294967296) % 10000 + 10000) % 10000)::INTEGER AS bucket FROM f3
),
doc_buckets AS (SELECT DISTINCT doc, bucket FROM train_tokens JOIN buckets USING (term)),
n_docs AS (SELECT count(*) AS n FROM train_docs),
idf AS (
    SELECT r.range::INTEGER AS bucket, count(d.doc) AS doc_freq,
           ln(((SELECT n FROM n_docs) + 1.0) / (count(d.doc) + 1.0)) AS idf,
           (SELECT n FROM n_docs) AS num_docs
    FROM range(10000) r LEFT JOIN doc_buckets d ON d.bucket = r.range
    GROUP BY r.range
)
SELECT b.bucket, count(*) AS terms, i.doc_freq, min(b.term) AS first_term
FROM buckets b JOIN idf i ON i.bucket = b.bucket
GROUP BY b.bucket, i.doc_freq
