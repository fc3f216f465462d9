"""Running counts of a request stream against a batch count, with replays and restarts."""

import datetime as dt
import os

import pytest

from songsift.sources.tables import REQUEST_SCHEMA
from songsift.streaming.activity import activity_of, counted, read_activity, start_activity_stream
from songsift.streaming.requests import run_to_end


def at(hour, minute=0, second=0):
    return dt.datetime(2026, 7, 1, hour, minute, second, tzinfo=dt.timezone.utc)


# Made-up requests: (id, sent, received, channel, text)
ROWS = [
    (1, at(9), at(9), "web", "abc"), (2, at(9, 59, 59), at(10), "web", None), (3, at(9), at(9), "Web", ""),
    (4, at(10), at(10), "web", "  "), (5, at(10), at(10), "api", "né😀"), (6, at(8), at(23), "web", "late"),
]
EXPECTED = {(8, "web"): (1, 0, 4), (9, "web"): (2, 1, 3), (9, "Web"): (1, 1, 0), (10, "web"): (1, 0, 2),
            (10, "api"): (1, 0, 3)}


def land(spark, folder, rows):
    spark.createDataFrame(rows, REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def found(df):
    rows = df.selectExpr("hour(hour_start) h", "minute(hour_start) m", "channel", "requests", "rejected", "n_chars")
    return {(r["h"], r["channel"]): (r["requests"], r["rejected"], r["n_chars"]) for r in rows.collect() if not r["m"]}


@pytest.mark.parametrize("files_at_once", [1, None])
def test_counts_survive_replays_lateness_and_restarts(spark, scratch, files_at_once):
    landing, out = os.path.join(scratch, "landing"), [os.path.join(scratch, x) for x in ("counts", "checkpoint")]
    land(spark, landing, ROWS[:3])
    run_to_end(start_activity_stream(spark, landing, *out, max_files_per_trigger=files_at_once))
    assert found(read_activity(spark, out[0])) == {k: v for k, v in EXPECTED.items() if k[0] == 9}
    for rows in (ROWS[1:5], ROWS[:1], ROWS[3:], ROWS[:2], ROWS[5:] * 2):
        land(spark, landing, rows)
    run_to_end(start_activity_stream(spark, landing, *out, max_files_per_trigger=files_at_once))
    assert found(read_activity(spark, out[0])) == EXPECTED
    # Nothing new has come: a further restart changes nothing.
    run_to_end(start_activity_stream(spark, landing, *out))
    assert found(read_activity(spark, out[0])) == EXPECTED
    assert found(counted(activity_of(spark.createDataFrame(ROWS, REQUEST_SCHEMA)))) == EXPECTED


def test_a_batch_that_runs_again_counts_once(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), [os.path.join(scratch, x) for x in ("counts", "checkpoint")]
    land(spark, landing, ROWS[:3])
    run_to_end(start_activity_stream(spark, landing, *out))
    land(spark, landing, ROWS[3:])
    run_to_end(start_activity_stream(spark, landing, *out))
    # As if the stream had died after the last batch was written, before it was committed.
    commits = os.path.join(out[1], "commits")
    for name in os.listdir(commits):
        if name.strip(".").startswith("1"):
            os.remove(os.path.join(commits, name))
    run_to_end(start_activity_stream(spark, landing, *out))
    assert found(read_activity(spark, out[0])) == EXPECTED


def test_no_counts_before_the_first_batch(spark, scratch):
    assert read_activity(spark, scratch).count() == 0
