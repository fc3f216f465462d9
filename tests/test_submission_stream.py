"""A corpus that grows by a stream of submissions, with replays, restarts and a batch that runs twice."""

import datetime as dt
import os
from collections import Counter

from songsift.sources.tables import CORPUS_B_SCHEMA
from songsift.streaming.requests import run_to_end
from songsift.streaming.submissions import found_corpus, read_growing_corpus, start_submission_stream

NOON = dt.datetime(2026, 7, 1, 12, tzinfo=dt.timezone.utc)
# Made-up songs: (artist, track, release date, genre, lyrics)
FOUNDING = [("A", "one", 1999, "pop", "la"), ("A", "one", 1999, "pop", "la"), ("N/A", "two", 2001, None, None)]
SONGS = {1: ("B", "three", "2001-05-01", " Pop ", "la la"), 2: ("B", "three", "2001-05-01", " Pop ", "la la"),
         3: ("C", "null", None, "NaN", ""), 4: ("A", "one", "1999", "pop", "la")}
FOUNDED = [("A", "one", "1999", "pop", "la")] * 2 + [(None, "two", "2001", None, None)]
ADDED = {**SONGS, 3: ("C", None, None, None, None)}


def land(spark, folder, *ids):
    rows = [(i, lyrics, genre, track, artist, date, "made up", NOON)
            for i in ids for artist, track, date, genre, lyrics in [SONGS[i]]]
    spark.createDataFrame(rows, CORPUS_B_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_each_submission_is_added_once(spark, scratch):
    landing, corpus, checkpoint = (os.path.join(scratch, x) for x in ("landing", "corpus", "checkpoint"))
    founding = spark.createDataFrame(
        FOUNDING, "artist_name string, track_name string, release_date int, genre string, lyrics string")

    def songs():
        return Counter(tuple(r) for r in read_growing_corpus(spark, corpus).collect())

    def run(**options):
        found_corpus(spark, {"founding": founding}, corpus)
        run_to_end(start_submission_stream(spark, landing, corpus, checkpoint, **options))

    found_corpus(spark, {"founding": founding}, corpus)
    assert songs() == Counter(FOUNDED)
    land(spark, landing, 1, 1)
    run()
    assert songs() == Counter([*FOUNDED, ADDED[1]])
    land(spark, landing, 2, 3)
    land(spark, landing, 1, 4, 3)
    run(max_files_per_trigger=1)
    assert songs() == Counter([*FOUNDED, *ADDED.values()])
    # As if the stream had died after its last batch was written, before it was committed.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run()
    assert songs() == Counter([*FOUNDED, *ADDED.values()])
