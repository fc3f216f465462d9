"""Ranking and percentages against plain Python on generated inputs."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from songsift.functions.formatting import percent_text
from songsift.operators import results as R

LABELS = ["rock", "jazz", "pop", "hip hop", "Pop", " soul "]
# Probabilities drawn from a few values so that ties are common.
VALUES = st.sampled_from([0.0, 0.05, 0.1, 0.125, 0.2, 0.25, 0.4, 0.5, 1.0 / 3.0])


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(VALUES, min_size=len(LABELS), max_size=len(LABELS)), min_size=1, max_size=20))
def test_ranking_matches_python(spark, rows):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(rows)], "request_id long, p array<double>")
    ranked = df.select("request_id", R.ranked_pairs(LABELS, F.col("p")).alias("r"))
    top_label, top_p = R.top_of(F.col("r"))
    got = {r["request_id"]: (r["t"], r["tp"], [(x["label"], x["probability"]) for x in r["r"]])
           for r in ranked.select("request_id", "r", top_label.alias("t"), top_p.alias("tp")).collect()}
    for i, probs in enumerate(rows):
        order = sorted(zip(LABELS, probs), key=lambda lp: (-lp[1], lp[0].encode("utf-8")))
        best = order[0] if order[0][1] > 0 else (None, None)
        assert got[i] == (best[0], best[1], order)


@settings(max_examples=50, deadline=None)
@given(st.lists(st.floats(min_value=0.0, max_value=1.0, allow_nan=False), min_size=1, max_size=50))
def test_percentages_match_python(spark, probs):
    df = spark.createDataFrame([(p,) for p in probs], "p double")
    got = [r[0] for r in df.select(percent_text(F.col("p"))).collect()]
    expected = []
    for p in probs:
        hundredths = math.floor(p * 10000.0 + 0.5)
        expected.append(f"{hundredths // 100}.{hundredths % 100:02d}")
    assert got == expected
