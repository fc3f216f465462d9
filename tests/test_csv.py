"""The lossless CSV dialect: write, read back, overwrite, and missing input."""

import os

import pytest
from pyspark.sql import types as T

from songsift.sources.csv import read_merged_csv, read_source_csv, write_csv
from songsift.sources.tables import CORPUS_B_SCHEMA

VALUES = [
    "  padded both ends\t", 'a,"b"\nsecond line', "back\\slash", "crlf\r\nline", "tab\tinside",
    "ünïcödé — 你好 🎸", '"', "\n", None,
]


def test_round_trip_keeps_every_value(spark, scratch):
    schema = "artist_name string, track_name string, release_date string, genre string, lyrics string"
    rows = [(v, f"t{i}", "2019-05-01", "pop", v) for i, v in enumerate(VALUES)]
    df = spark.createDataFrame(rows, schema).repartition(3)
    path = os.path.join(scratch, "corpus")
    write_csv(df, path)
    back = read_merged_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_writing_again_replaces_earlier_files(spark, scratch):
    path = os.path.join(scratch, "corpus")
    schema = "artist_name string, track_name string, release_date string, genre string, lyrics string"
    write_csv(spark.createDataFrame([("a", "b", "c", "d", "e")] * 5, schema), path)
    write_csv(spark.createDataFrame([("x", "y", "z", "w", "v")], schema), path)
    assert [tuple(r) for r in read_merged_csv(spark, path).collect()] == [("x", "y", "z", "w", "v")]


def test_source_scan_nulls_markers_and_keeps_types(spark, scratch):
    import datetime as dt
    ts = dt.datetime(2026, 1, 5, 12, 30, 1, 123456)
    rows = [(1, "NA", " rock ", "T", "Ann", "2019", "u1", ts),
            (2, "line\r\nnext", "", "n/a", "null", None, "u2", ts)]
    df = spark.createDataFrame(rows, CORPUS_B_SCHEMA)
    path = os.path.join(scratch, "b")
    write_csv(df, path)
    back = {r["submission_id"]: r for r in read_source_csv(spark, path, CORPUS_B_SCHEMA).collect()}
    assert back[1]["lyrics"] is None and back[1]["genre"] == " rock "
    assert back[2]["lyrics"] == "line\r\nnext" and back[2]["genre"] is None
    assert back[2]["track_name"] is None and back[2]["artist_name"] is None
    assert back[1]["submitted_at"] == ts


def test_missing_path_fails_naming_it(spark, scratch):
    missing = os.path.join(scratch, "nothing-here")
    with pytest.raises(Exception) as err:
        read_source_csv(spark, missing, CORPUS_B_SCHEMA)
    assert "nothing-here" in str(err.value)
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    with pytest.raises(FileNotFoundError):
        read_source_csv(spark, empty, T.StructType(CORPUS_B_SCHEMA.fields))


def test_merging_csv_sources_equals_merging_the_tables(spark, sf_small, scratch):
    from songsift.operators.corpus import merged_corpus
    from songsift.plans import jobs
    from songsift.sources.tables import read_sources
    tables = read_sources(spark, sf_small)
    csv_sources = {}
    for name, df in tables.items():
        path = os.path.join(scratch, name)
        write_csv(df.repartition(2), path)
        csv_sources[name] = read_source_csv(spark, path, df.schema)
    result = jobs.merge_corpora(spark, csv_sources, os.path.join(scratch, "merged"))
    expected = sorted(map(tuple, merged_corpus(tables).collect()), key=str)
    assert sorted(map(tuple, result.corpus.collect()), key=str) == expected
    assert result.rows == len(expected)
    assert sum(r["rows"] for r in result.distribution.collect()) == sum(
        1 for r in expected if r[3] is not None)
