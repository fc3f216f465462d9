"""Filling in genres, request drift and term importance, on made-up rows and the tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from songsift.plans import table_jobs as J
from songsift.plans import upkeep_jobs as U


def test_complete_genres_fills_only_songs_with_lyrics(spark, sf_small):
    done = U.complete_genres(spark, sf_small).persist()
    songs = J.corpus(spark, sf_small)
    assert done.columns == [*songs.columns, "predicted", "probability"]
    same = [c for c in songs.columns if c != "genre"]
    assert not done.select(same).exceptAll(songs.select(same)).count() and done.count() == songs.count()
    stored = done.where("not predicted")
    assert not stored.select(songs.columns).exceptAll(songs.where("genre is not null or lyrics is null")).count()
    assert not stored.where("probability is not null").count()
    labels = [r["genre"] for r in J.model_labels(spark, sf_small).collect()]
    assert not done.where("predicted").where(~F.col("genre").isin(labels) | ~F.col("probability").between(1e-9, 1)).count()
    assert done.where("predicted").count() == songs.where("genre is null and lyrics is not null").count() > 0


def test_weekly_figures_by_hand(spark):
    # Made-up rows. 2024-01-01 is a Monday.
    training = spark.createDataFrame([("rock", "river stone"), ("rock", "river"), ("jazz", "moon"), ("pop", "sun")],
                                     "genre string, lyrics string")
    sent = [dt.datetime(2024, 1, d, h, tzinfo=dt.timezone.utc) for d, h in ((1, 0), (7, 23), (8, 0))]
    requests = spark.createDataFrame(list(zip(sent, ["River RIVER comet", "the ...", "?"], ["rock", "jazz", "rock"])),
                                     "sent_at timestamp, lyrics string, top_label string")
    words = {str(r["week_start"]): (r["token_free"], r["tokens"], r["unseen_share"])
             for r in U.weekly_vocabulary(requests, training).collect()}
    assert words == {"2024-01-01": (1, 3, pytest.approx(1 / 3)), "2024-01-08": (1, 0, None)}
    shift = {str(r["week_start"]): (r["requests"], r["genre_shift"])
             for r in U.weekly_genre_shift(requests, training).collect()}
    assert shift == {"2024-01-01": (2, pytest.approx(0.25)), "2024-01-08": (1, pytest.approx(0.5))}


def test_each_request_is_scored_once(spark):
    # Made-up rows; the function stands in for a model.
    training = spark.createDataFrame([("rock", "river"), ("jazz", "moon")], "genre string, lyrics string")
    calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def genre(n):
        calls.add(1)
        return "rock" if n % 2 else "jazz"

    scored = spark.range(10).select(F.timestamp_seconds("id").alias("sent_at"), genre("id").alias("top_label"))
    assert U.weekly_genre_shift(scored, training).first()["genre_shift"] == 0
    assert calls.value == 10


def test_request_drift_counts_every_accepted_request(spark, sf_small):
    rows = U.request_drift(spark, sf_small).collect()
    assert sum(r["requests"] for r in rows) == J.accepted_requests(spark, sf_small).count()
    assert sum(r["token_free"] for r in rows) == J.token_free_texts(spark, sf_small).count()
    assert all(r["week_start"].weekday() == 0 and 0 <= r["genre_shift"] <= 1 for r in rows)


def test_term_importance_agrees_with_the_trees(spark, sf_small):
    rows = U.term_importance(spark, sf_small).collect()
    assert sum(r["importance"] for r in rows) == pytest.approx(1, abs=1e-9)
    assert all((r["importance"] > 0) == (r["splits"] > 0) for r in rows)
    assert sum(r["splits"] for r in rows) == J.forest_structure(spark, sf_small).where("feature is not null").count()
    assert len(rows) == J.bucket_collisions(spark, sf_small).count()
