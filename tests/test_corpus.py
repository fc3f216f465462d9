"""Validating, projecting, merging and splitting corpora."""

import hashlib

import pytest
from pyspark.sql import functions as F

from songsift.operators import corpus as C
from songsift.operators import profile as P
from songsift.settings import NULL_MARKERS


def _sources(spark):
    # Two made-up corpora: different column order, an integer year, an extra column.
    a = spark.createDataFrame(
        [(1, "Ann", "Song", 1999, "pop", "la la", "x"),
         (2, "NA", "Other", None, "Pop", "NA", "y"),
         (3, "Bob", "", 2001, None, "hey", "z")],
        "entry_id long, artist_name string, track_name string, release_date long, genre string, "
        "lyrics string, topic string")
    b = spark.createDataFrame(
        [("la la", " rock ", "T", "Cy", "2019-05-01"), ("", "n/a", "U", "Dee", "19xx"),
         (None, "jazz", "V", "Eve", "unknown")],
        "lyrics string, genre string, track_name string, artist_name string, release_date string")
    return {"a": a, "b": b}


def test_merged_corpus_casts_before_union_and_nulls_markers(spark):
    rows = C.merged_corpus(_sources(spark)).collect()
    assert len(rows) == 6
    assert [c for c in rows[0].asDict()] == ["artist_name", "track_name", "release_date", "genre", "lyrics"]
    got = sorted(tuple(r) for r in rows if r["artist_name"] in ("Ann", "Cy", "Dee", "Eve"))
    assert ("Ann", "Song", "1999", "pop", "la la") in got
    assert ("Cy", "T", "2019-05-01", " rock ", "la la") in got
    assert ("Dee", "U", "19xx", None, None) in got
    markers = [r for r in rows if r["track_name"] == "Other"][0]
    assert markers["artist_name"] is None and markers["lyrics"] is None and markers["release_date"] is None


def test_project_keeps_markers(spark):
    rows = C.union_sources([C.project_columns(df, source=n) for n, df in _sources(spark).items()])
    assert rows.filter(F.col("artist_name") == "NA").count() == 1
    assert rows.filter(F.col("track_name") == "").count() == 1


def test_missing_columns_are_all_reported(spark):
    src = _sources(spark)
    src["b"] = src["b"].drop("genre", "lyrics")
    with pytest.raises(C.MissingColumnsError) as err:
        C.merged_corpus(src)
    assert err.value.missing == [("b", "genre"), ("b", "lyrics")]
    report = {(r["source"], r["column_name"]): r["present"]
              for r in C.require_columns(spark, src).collect()}
    assert len(report) == 10 and report[("b", "genre")] is False and report[("a", "genre")]


def test_keyed_split_matches_md5_rule(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet").select(
        F.col("doc_id").cast("string").alias("lyrics"), F.lit("x").alias("genre"))
    flagged = C.keyed_split(docs).filter("is_train")
    assert flagged.count() == 803
    assert flagged.agg(F.sum(F.col("lyrics").cast("long"))).first()[0] == 397093


def test_keyed_split_agrees_with_python_and_keeps_copies_together(spark):
    texts = ["same", "same", "other", "Same", "x" * 500, "ünïcode"]
    df = spark.createDataFrame([(t, "g") for t in texts], "lyrics string, genre string")
    got = [(r["lyrics"], r["is_train"]) for r in C.keyed_split(df).collect()]
    for text, flag in got:
        digest = hashlib.md5(f"42:{text}".encode()).hexdigest()
        assert flag == (int(digest[:8], 16) % 10000 < 8000)
    assert len({flag for text, flag in got if text == "same"}) == 1


def test_random_split_is_disjoint_and_repeatable(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("lyrics"), F.lit("g").alias("genre"))
    first = C.random_split_sizes(df).first()
    again = C.random_split_sizes(df).first()
    assert first == again
    assert first["train_rows"] + first["test_rows"] == 5000
    assert abs(first["train_share"] - 0.8) <= 4 * (0.16 / 5000) ** 0.5


def test_rejects_and_profiles(spark):
    corpus = spark.createDataFrame(
        [("pop", "a"), (None, "b"), ("pop", None), (" Pop ", "c"), ("POP", "a"), ("rock", "a")],
        "genre string, lyrics string")
    reasons = {r["reason"]: r["rows"] for r in P.training_input_rejects(corpus).collect()}
    assert reasons == {"missing_lyrics": 1, "missing_genre": 1, "usable": 4}
    variants = P.label_variants(corpus).collect()
    assert [(r["normal_form"], r["spellings"], r["rows"], r["main_spelling"]) for r in variants] == [
        ("pop", 3, 4, "pop")]


def test_null_marker_counts_are_exact(spark):
    df = spark.createDataFrame([(m,) for m in NULL_MARKERS] + [(" NA",), ("na",), (None,)], "v string")
    row = P.null_marker_counts({"t": df}).first()
    assert (row["markers"], row["nulls"]) == (len(NULL_MARKERS), 1)


def test_requests_are_deduplicated_and_flagged(spark):
    # Made-up requests: a replayed delivery, empty, whitespace and marker-like texts.
    rows = [(1, "hello"), (1, "hello"), (2, None), (3, ""), (4, "   "), (5, "NA")]
    df = spark.createDataFrame(rows, "request_id long, lyrics string")
    flags = {r["request_id"]: (r["accepted"], r["reason"]) for r in C.reject_empty_text(df).collect()}
    assert flags == {1: (True, None), 2: (False, "No lyrics provided"),
                     3: (False, "No lyrics provided"), 4: (True, None), 5: (True, None)}


def test_quantiles_are_ordered(spark):
    df = spark.createDataFrame([(i, "x" * (i % 97)) for i in range(1000)] + [(2000, None)],
                               "request_id long, lyrics string")
    row = P.text_length_quantiles(df.select(F.char_length("lyrics").alias("n_chars"))).first()
    assert row["requests"] == 1000
    assert row["p50"] <= row["p90"] <= row["p99"] <= row["max_chars"] == 96


def test_request_length_quantiles_are_within_rank_error(spark, sf_medium):
    from songsift.plans import table_jobs as J
    row = J.text_length_quantiles(spark, sf_medium).first()
    lengths = sorted(r["n_chars"] for r in J.text_length(spark, sf_medium).collect()
                     if r["n_chars"] is not None)
    n = len(lengths)
    assert row["requests"] == n and row["max_chars"] == lengths[-1]
    for q, value in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        ranks = [i for i, v in enumerate(lengths) if v == value]
        assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_empty_inputs_give_empty_or_zero_results(spark):
    empty = spark.createDataFrame([], "genre string, lyrics string")
    row = C.random_split_sizes(empty).first()
    assert (row["total_rows"], row["train_rows"], row["train_share"]) == (0, 0, None)
    assert {r["reason"]: r["rows"] for r in P.training_input_rejects(empty).collect()} == {
        "missing_lyrics": 0, "missing_genre": 0, "usable": 0}
    assert P.majority_baseline(C.keyed_split(empty)).first()["accuracy"] is None


def test_label_normal_form_trims_any_edge_white_space(spark):
    df = spark.createDataFrame([("\tHip Hop \n",), ("hip hop",), ("hip-hop",)], "genre string")
    rows = P.label_variants(df).collect()
    assert [(r["normal_form"], r["spellings"]) for r in rows] == [("hip hop", 2)]
