"""Tuning, promotion and training from CSV, on small corpora made up for these tests."""

from dataclasses import replace

import pytest

from songsift.operators import model
from songsift.operators.corpus import MissingColumnsError, keyed_split
from songsift.operators.model import MIN_FIT_PARTITIONS, fit_classifier, forest_of, term_count_rows
from songsift.plans import jobs
from songsift.plans import table_jobs as J
from songsift.settings import DEFAULT_SETTINGS
from songsift.sources.csv import read_merged_csv, write_csv
from songsift.sources.service import load_model_in_service, model_in_service
from songsift.sources.tables import read_sources

SMALL = replace(DEFAULT_SETTINGS, num_features=200, num_trees=5, max_depth=3)
WORDS = {"rock": "guitar road thunder", "jazz": "smoke saxophone midnight", "pop": "dance summer radio"}


def made_up_songs(spark, genres=("rock", "jazz", "pop"), n=40):
    rows = [("a", "t", "2000", g, f"{WORDS[g]} number{i % 25}") for g in genres for i in range(n)]
    return spark.createDataFrame(rows, "artist_name string, track_name string, release_date string, "
                                       "genre string, lyrics string")


def trees(model):
    return [t.toDebugString.split("\n", 1)[1] for t in forest_of(model).trees]  # without the tree's own id


def test_more_rows_are_fitted_in_more_partitions_and_storage_does_not_matter(spark):
    songs, settings = made_up_songs(spark, n=100), replace(SMALL, rows_per_fit_partition=20)
    with term_count_rows(songs, settings) as rows:
        assert rows.rdd.getNumPartitions() == 15 and rows.count() == 300
    with term_count_rows(songs.limit(10), settings) as rows:
        assert rows.rdd.getNumPartitions() == MIN_FIT_PARTITIONS
    assert trees(fit_classifier(spark, songs.repartition(7), settings)) == \
        trees(fit_classifier(spark, songs.coalesce(1), settings))


def test_partitions_of_a_fit_stop_growing_in_number(spark):
    settings = replace(SMALL, rows_per_fit_partition=20, max_fit_partitions=10)
    with term_count_rows(made_up_songs(spark, n=100), settings) as rows:
        assert rows.rdd.getNumPartitions() == 10 and rows.count() == 300


def test_no_model_in_service(spark, scratch):
    assert model_in_service(spark, scratch) is None
    with pytest.raises(FileNotFoundError):
        load_model_in_service(spark, scratch)


def _as_csv(spark, data_dir, scratch):
    paths = {}
    for name, table in read_sources(spark, data_dir).items():
        paths[name] = f"{scratch}/{name}"
        write_csv(table, paths[name])
    return paths


def test_train_from_csv_merges_trains_and_reports_the_saved_model(spark, sf_small, scratch):
    paths = _as_csv(spark, sf_small, scratch)
    settings = replace(DEFAULT_SETTINGS, num_features=300, num_trees=7, max_depth=4)
    row = jobs.train_from_csv(spark, paths, f"{scratch}/merged", f"{scratch}/model", settings).first()
    counts = J.row_counts(spark, sf_small).first()
    assert [row[c] for c in ("merged_rows", "train_rows", "test_rows")] == list(counts)
    assert (row["num_features"], row["num_trees"], row["max_depth"]) == (300, 7, 4)
    assert row["labels"] == J.training_rows(spark, sf_small).select("genre").distinct().count()
    merged, expected = read_merged_csv(spark, f"{scratch}/merged"), J.corpus(spark, sf_small)
    assert merged.exceptAll(expected).isEmpty() and expected.exceptAll(merged).isEmpty()


def test_train_from_csv_names_what_is_missing(spark, sf_small, scratch):
    paths = _as_csv(spark, sf_small, scratch)
    with pytest.raises(Exception, match="no_such_folder"):
        jobs.train_from_csv(spark, {**paths, "c": f"{scratch}/no_such_folder"}, f"{scratch}/m", f"{scratch}/n")
    write_csv(spark.createDataFrame([("x", "y")], "artist_name string, lyrics string"), f"{scratch}/narrow")
    with pytest.raises(MissingColumnsError, match="narrow lacks track_name.*narrow lacks genre"):
        jobs.train_from_csv(spark, {**paths, "narrow": f"{scratch}/narrow"}, f"{scratch}/m", f"{scratch}/n")
