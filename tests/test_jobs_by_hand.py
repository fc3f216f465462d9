"""Jobs on a few made-up rows, with every expected figure worked out by hand."""

import datetime as dt
import math

import pytest

from songsift.operators.corpus import keyed_split
from songsift.plans import table_jobs as J
from songsift.sources.tables import CORPUS_B_SCHEMA, REQUEST_SCHEMA

MOMENT = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
#: Made-up songs. The side of the keyed split that each text falls on is checked below.
A = [  # entry_id, genre, lyrics
    (1, "pop", "The RIVER river ÉTÉ"), (2, "pop", "moon"), (3, "Pop", None), (4, None, "stone"), (5, "NA", ""),
    (6, "rock", "moon"), (7, "rock", "the and"),
]
B = [(1, "rock", "Moon"), (1, "rock", "Moon"), (2, " rock", "n/a"), (3, "pop", "stone")]
REQUESTS = [(1, "river moon"), (1, "river moon"), (2, None), (3, ""), (4, " "), (5, "The AND"), (6, "moon Moon stone"),
            (2, None), (6, "moon Moon stone")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(
        [(i, "x", "y", 1999, g, t, "z", MOMENT) for i, g, t in A],
        "entry_id long, artist_name string, track_name string, release_date long, genre string, lyrics string, "
        "topic string, loaded_at timestamp").write.parquet(f"{folder}/lyric_corpus_a.parquet")
    spark.createDataFrame([(i, t, g, "y", "x", "1999", "u", MOMENT) for i, g, t in B], CORPUS_B_SCHEMA).write.parquet(
        f"{folder}/lyric_corpus_b.parquet")
    spark.createDataFrame([(i, MOMENT, MOMENT, "web", t) for i, t in REQUESTS], REQUEST_SCHEMA).write.parquet(
        f"{folder}/classify_requests.parquet")
    return folder


@pytest.fixture(scope="module")
def sides(spark, tables):
    """Whether each usable text is a training text."""
    found = {r["lyrics"]: r["is_train"] for r in keyed_split(J.corpus(spark, tables)).collect()}
    assert set(found) == {"The RIVER river ÉTÉ", "moon", "the and", "Moon", "stone"}
    return found


USABLE = [("pop", "The RIVER river ÉTÉ"), ("pop", "moon"), ("rock", "moon"), ("rock", "the and"), ("rock", "Moon"),
          ("rock", "Moon"), ("pop", "stone")]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_row_counts(spark, tables, sides):
    train = sum(sides[t] for _, t in USABLE)
    assert rows(J.row_counts(spark, tables)) == [(11, train, 7 - train)]


def test_distinct_labels(spark, tables):
    assert rows(J.distinct_labels(spark, tables)) == [(" rock",), ("Pop",), ("pop",), ("rock",)]
    assert rows(J.distinct_label_count(spark, tables)) == [(5,)]


def test_lowercase_text(spark, tables):
    assert rows(J.lowercase_text(spark, tables)) == [
        (1, "the river river été"), (2, "moon"), (3, None), (4, "stone"), (5, ""), (6, "moon"), (7, "the and")]


def test_row_errors(spark, tables):
    error = "No lyrics provided"
    assert rows(J.row_errors(spark, tables)) == [
        (1, None, True), (2, error, False), (3, error, False), (4, None, True), (5, None, True), (6, None, True)]


def test_split_label_balance(spark, tables, sides):
    expected = []
    for genre in ("pop", "rock"):
        on = [sides[t] for g, t in USABLE if g == genre]
        expected.append((genre, sum(on), len(on) - sum(on)))
    assert rows(J.split_label_balance(spark, tables)) == expected


def test_genre_distribution_by_source(spark, tables):
    # Shares of the rows that have a genre.
    found = {(r["source"], r["genre"]): (r["rows"], r["share"])
             for r in J.genre_distribution_by_source(spark, tables).collect()}
    a, b = "lyric_corpus_a", "lyric_corpus_b"
    assert found == {
        (a, "pop"): (2, 0.4), (a, "Pop"): (1, 0.2), (a, "rock"): (2, 0.4),
        (b, "rock"): (2, 0.5), (b, " rock"): (1, 0.25), (b, "pop"): (1, 0.25)}


def test_token_free_texts(spark, tables):
    assert rows(J.token_free_texts(spark, tables)) == [(4, 0, 1), (5, 2, 7)]


def test_schema_conflicts(spark, tables):
    found = {r["column_name"]: (r["type_a"], r["type_b"], r["agree"], r["target"])
             for r in J.schema_conflicts(spark, tables).collect()}
    text = ("string", "string", True, "string")
    assert found == {"artist_name": text, "track_name": text, "genre": text, "lyrics": text,
                     "release_date": ("bigint", "string", False, "string")}


def training_terms(sides):
    """Each training row's kept terms."""
    kept = {"The RIVER river ÉTÉ": {"river", "t"}, "moon": {"moon"}, "Moon": {"moon"}, "the and": set(),
            "stone": {"stone"}}
    # An ASCII word pattern cuts accented letters out, and "t" is on the list of stop words.
    kept["The RIVER river ÉTÉ"].discard("t")
    return [kept[t] for _, t in USABLE if sides[t]]


def test_bucket_collisions(spark, tables, sides):
    terms = training_terms(sides)
    expected = sorted((sum(t in row for row in terms), t) for t in set().union(*terms))
    found = J.bucket_collisions(spark, tables).collect()
    assert sorted((r["doc_freq"], r["first_term"]) for r in found) == expected  # these words share no bucket
    assert all(r["terms"] == 1 for r in found)


def test_feature_table(spark, tables, sides):
    terms = training_terms(sides)
    weight = {t: math.log((len(terms) + 1) / (sum(t in row for row in terms) + 1)) for t in ("river", "moon", "stone")}
    expected = [(1, 1.0, weight["moon"]), (1, 1.0, weight["river"]), (6, 1.0, weight["stone"]), (6, 2.0, 2 * weight["moon"])]
    found = [(r["request_id"], r["tf"], r["value"]) for r in J.feature_table(spark, tables).collect()]
    assert sorted(found) == [pytest.approx(row) for row in sorted(expected)]


def test_majority_baseline_accuracy(spark, tables, sides):
    genres = [g for g, t in USABLE if sides[t]]
    top = min(set(genres), key=lambda g: (-genres.count(g), g))
    test = [g for g, t in USABLE if not sides[t]]
    right = test.count(top)
    assert rows(J.majority_baseline_accuracy(spark, tables)) == [
        (top, len(test), right, pytest.approx(right / len(test)) if test else None)]
