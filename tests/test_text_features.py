"""Tokens, stop words, hashed buckets, IDF weights and label indices on hand-built rows."""

import math

import pytest
from pyspark.sql import functions as F

from songsift.functions.text import UNICODE_GAP_PATTERN, english_stop_words
from songsift.operators import features as X
from songsift.operators import profile as P
from songsift.settings import DEFAULT_SETTINGS as S

TOKEN_CASES = [
    ("I'll say we DON'T, can't, won't; I'm here",
     "i ll say we don t can t won t i m here", "ll say won m"),
    ("Love love LOVE\nnight", "love love love night", "love love love night"),
    ("Café déjà-vu Straße", "caf d j vu stra e", "caf d j vu stra e"),
    ("snake_case 99 problems", "snake_case 99 problems", "snake_case 99 problems"),
    ("the and of", "the and of", ""),
    ("", "", ""),
    ("   ", "", ""),
    ("!!!", "", ""),
    ("你好 мир", "", ""),
]


def _rows(spark, texts, col="lyrics"):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], f"id long, {col} string")


def test_tokens_and_stop_words(spark):
    df = X.with_tokens(_rows(spark, [c[0] for c in TOKEN_CASES] + [None]), S)
    got = {r["id"]: (r["words"], r["filtered_words"]) for r in df.collect()}
    for i, (_, tokens, kept) in enumerate(TOKEN_CASES):
        assert got[i] == (tokens.split(), kept.split()), TOKEN_CASES[i][0]
    assert got[len(TOKEN_CASES)] == ([], [])


def test_token_rows_keep_positions_and_repeats(spark):
    df = X.with_tokens(_rows(spark, ["b a b", "", "the"]), S, kept=None)
    rows = sorted(tuple(r) for r in X.token_rows(df, "id", "words").collect())
    assert rows == [(0, 0, "b"), (0, 1, "a"), (0, 2, "b"), (2, 0, "the")]


def test_unicode_tokenizer_keeps_accents_and_scripts(spark):
    df = X.with_tokens(_rows(spark, ["Café déjà-vu Straße", "你好 мир 🎸 rock"]), S,
                       pattern=UNICODE_GAP_PATTERN, kept=None)
    got = {r["id"]: r["words"] for r in df.collect()}
    assert got[0] == ["café", "déjà", "vu", "straße"]
    assert got[1] == ["你好", "мир", "rock"]


def test_stop_list_is_the_english_default():
    words = english_stop_words()
    assert len(words) == 181
    assert words[:4] == ["i", "me", "my", "myself"] and words[-1] == "would"
    assert "won't" in words and "ll" not in words


def test_buckets_match_murmur3_seed_42(spark):
    df = spark.createDataFrame([(0, "love"), (1, "night"), (2, "road"), (3, "guitar")],
                               "id long, lyrics string")
    rows = {r["id"]: r["bucket"] for r in X.hashed_tf_rows(df, "id", S).collect()}
    assert rows == {0: 6240, 1: 6869, 2: 5725, 3: 4803}


def test_hashed_counts_add_repeats_and_sum_to_kept_tokens(spark):
    df = _rows(spark, ["love love night the", "", "!!!"])
    rows = X.hashed_tf_rows(df, "id", S).collect()
    assert sorted((r["id"], r["bucket"], r["count"]) for r in rows) == [(0, 6240, 2.0), (0, 6869, 1.0)]
    counts = {r["id"]: r["n_kept"] for r in X.token_counts(df, "id", S).collect()}
    assert counts == {0: 3, 1: 0, 2: 0}


def test_idf_weights_and_tfidf(spark):
    train = _rows(spark, ["love love night", "love road", "love night rain", ""])
    idf = {r["bucket"]: r for r in X.idf_table(spark, X.fit_idf(train, S)).collect()}
    assert len(idf) == S.num_features
    assert idf[6240]["doc_freq"] == 3 and idf[6240]["num_docs"] == 4
    assert idf[6240]["idf"] == pytest.approx(0.223144, abs=1e-6)
    assert idf[6869]["idf"] == pytest.approx(0.510826, abs=1e-6)
    assert idf[5725]["idf"] == pytest.approx(0.916291, abs=1e-6)
    assert idf[4803]["idf"] == pytest.approx(math.log(5), abs=1e-12)
    weights = X.idf_table(spark, X.fit_idf(train, S))
    first = X.weighted_rows(X.hashed_tf_rows(train.filter("id = 0"), "id", S), weights, S)
    got = {r["bucket"]: r["value"] for r in first.collect()}
    assert got == pytest.approx({6240: 0.446287, 6869: 0.510826}, abs=1e-6)


def test_label_index_and_encoding(spark):
    labels = ["rock", "pop", "rock", "pop", "jazz", "Pop", None]
    corpus = spark.createDataFrame([(g, "x") for g in labels], "genre string, lyrics string")
    train = corpus.filter(F.col("genre").isNotNull())
    model = X.fit_label_index(train, S)
    assert list(model.labels) == ["pop", "rock", "Pop", "jazz"]
    extended = corpus.unionByName(spark.createDataFrame([("soul", "x")], "genre string, lyrics string"))
    enc = {r["genre"]: r["label"] for r in X.label_encode(spark, extended, list(model.labels), S).collect()}
    assert enc == {"pop": 0.0, "rock": 1.0, "Pop": 2.0, "jazz": 3.0, "soul": 4.0, None: 4.0}
    assert P.distinct_label_count(corpus).first()["labels"] == 5
    assert P.label_distribution(corpus).count() == 4
    table = {r["genre"]: (r["label_index"], r["train_rows"])
             for r in X.label_index_with_counts(spark, train, S).collect()}
    assert table == {"pop": (0, 2), "rock": (1, 2), "Pop": (2, 1), "jazz": (3, 1)}


def test_term_statistics_against_brute_force(spark):
    texts = ["love love night", "love road", "love night rain", "", "road road road the", "love road"]
    df = _rows(spark, texts)
    got = {r["term"]: (r["doc_freq"], r["occurrences"]) for r in X.term_doc_freq(df, S).collect()}
    expected: dict[str, list[int]] = {}
    stop = set(english_stop_words())
    for t in texts:
        kept = [w for w in t.lower().split() if w not in stop]
        for w in set(kept):
            expected.setdefault(w, [0, 0])[0] += 1
        for w in kept:
            expected.setdefault(w, [0, 0])[1] += 1
    assert got == {k: tuple(v) for k, v in expected.items()}


def test_top_terms_ranked_within_label(spark):
    rows = [("pop", "a a b c"), ("pop", "b b"), ("rock", "z"), ("rock", "z y y x")]
    df = spark.createDataFrame(rows, "genre string, lyrics string")
    got = [(r["genre"], r["rank"], r["term"], r["occurrences"], r["doc_freq"])
           for r in X.top_terms_per_label(df, 2, S).orderBy("genre", "rank").collect()]
    assert got == [("pop", 1, "b", 3, 2), ("pop", 2, "c", 1, 1),
                   ("rock", 1, "y", 2, 1), ("rock", 2, "z", 2, 2)]


def test_vocabulary_estimate_close_to_exact(spark, sf_medium):
    from songsift.plans import table_jobs as J
    est = J.approx_vocabulary_size(spark, sf_medium).first()
    usable = J.merged(spark, sf_medium)
    exact = (X.with_tokens(usable.filter(F.col("lyrics").isNotNull() & F.col("genre").isNotNull()), S)
             .select(F.explode("filtered_words").alias("t")).distinct().count())
    assert abs(est["approx_terms"] - exact) <= 0.05 * exact
    assert est["buckets"] == 10000


def test_model_weights_equal_a_fresh_idf_fit(spark, sf_small):
    from pyspark.ml.feature import IDFModel
    from songsift.operators import model as M
    from songsift.plans import table_jobs as J
    from songsift.plans.artefacts import trained_model
    stage = M.stage_of(trained_model(spark, sf_small), IDFModel)
    fresh = X.fit_idf(J.training_rows(spark, sf_small), S)
    assert stage.idf.toArray().tolist() == fresh.idf.toArray().tolist()
    assert list(stage.docFreq) == list(fresh.docFreq) and stage.numDocs == fresh.numDocs


def test_entries_of_dense_and_sparse_vectors(spark):
    from pyspark.ml.linalg import Vectors
    from songsift.functions.text import sparse_entries
    df = spark.createDataFrame([(0, Vectors.sparse(5, [1, 3], [2.0, 1.0])),
                                (1, Vectors.dense([0.0, 4.0, 0.0]))], ["id", "v"])
    got = {r["id"]: [(e["bucket"], e["value"]) for e in r["e"]]
           for r in df.select("id", sparse_entries("v").alias("e")).collect()}
    assert got == {0: [(1, 2.0), (3, 1.0)], 1: [(1, 4.0)]}


def test_unicode_tokens_match_a_brute_force_tokenizer(spark, sf_medium):
    import regex
    from songsift.plans import table_jobs as J
    word = regex.compile(r"[\p{Alphabetic}\p{Mn}\p{Me}\p{Mc}\p{Nd}\p{Pc}\u200c\u200d]+")
    texts = {r["entry_id"]: r["lyrics"] for r in
             spark.read.parquet(f"{sf_medium}/lyric_corpus_a.parquet").collect()}
    got: dict[int, list[tuple[int, str]]] = {}
    for r in J.tokenize_unicode(spark, sf_medium).collect():
        got.setdefault(r["entry_id"], []).append((r["position"], r["token"]))
    for entry_id, text in texts.items():
        expected = word.findall(text.lower()) if text is not None else []
        assert [t for _, t in sorted(got.get(entry_id, []))] == expected, entry_id
