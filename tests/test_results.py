"""Ranking, top label, percentages and JSON on hand-made probabilities."""

import json

from pyspark.sql import functions as F

from songsift.functions.formatting import caption, percent_text
from songsift.operators import results as R
from songsift.settings import NO_LYRICS_ERROR

LABELS = ["rock", "jazz", "pop"]


def _probs(spark, rows):
    return spark.createDataFrame(rows, "request_id long, p array<double>")


def test_ties_go_to_the_lowest_label(spark):
    df = _probs(spark, [(1, [0.4, 0.4, 0.2]), (2, [0.0, 0.0, 0.0]), (3, [0.1, 0.2, 0.7])])
    ranked = df.select("request_id", R.ranked_pairs(LABELS, F.col("p")).alias("r"))
    top_label, top_p = R.top_of(F.col("r"))
    tops = {r["request_id"]: (r["t"], r["tp"]) for r in
            ranked.select("request_id", top_label.alias("t"), top_p.alias("tp")).collect()}
    assert tops == {1: ("jazz", 0.4), 2: (None, None), 3: ("pop", 0.7)}
    rows = R.ranked_rows(ranked, "request_id", "r").filter("request_id = 1").orderBy("rank").collect()
    assert [(r["rank"], r["label"]) for r in rows] == [(1, "jazz"), (2, "rock"), (3, "pop")]


def test_long_form_and_map_agree(spark):
    df = _probs(spark, [(1, [0.5, 0.25, 0.25])])
    long_rows = {(r["label"], r["probability"], r["label_count"])
                 for r in R.long_form(df, "request_id", LABELS, "p").collect()}
    assert long_rows == {("rock", 0.5, 3), ("jazz", 0.25, 3), ("pop", 0.25, 3)}
    text = df.select(F.to_json(R.probability_map(LABELS, F.col("p")))).first()[0]
    assert text == '{"jazz":0.25,"pop":0.25,"rock":0.5}'


def test_percentages_round_half_up_on_hundredths(spark):
    cases = [(0.1234, "12.34"), (0.075, "7.50"), (1.0, "100.00"), (0.0, "0.00"),
             (0.00005, "0.01"), (0.99995, "100.00"), (0.12345, "12.35")]
    df = spark.createDataFrame([(p,) for p, _ in cases], "p double")
    got = [r[0] for r in df.select(percent_text(F.col("p"))).collect()]
    assert got == [t for _, t in cases]
    cap = spark.createDataFrame([("hip hop", 0.075)], "l string, p double").select(
        caption(F.col("l"), percent_text(F.col("p")))).first()[0]
    assert cap == "hip hop (7.50%)"


def test_json_objects(spark):
    df = spark.createDataFrame([(NO_LYRICS_ERROR, None), (None, {"b": 0.25, "a": 0.75})],
                               "error string, m map<string,double>")
    got = [r[0] for r in df.select(R.result_json(F.col("error"), F.col("m"))).collect()]
    assert got[0] == '{"error":"No lyrics provided"}'
    assert json.loads(got[1]) == {"b": 0.25, "a": 0.75}
